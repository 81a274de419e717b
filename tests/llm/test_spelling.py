"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tidemart.llm import spelling


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_variants(texts):
    runs = (run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items())


@pytest.mark.parametrize("letters", ["ab", "abcdeéÀ÷"])
def test_variants_match_comparison_of_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    words = ["".join(rng.choices(letters, k=rng.choice([3, 4, 5, 5, 6, 7, 8, 9]))) for _ in range(300)]
    words += [word[:i] + rng.choice(letters) + word[i + rng.randrange(2):] for word in words for i in (rng.randrange(len(word)),)]
    words += ["a" * 40, "a" * 41, "b" + "a" * 40, "Straße", "strase"]
    pool = [word for word in words for _ in range(rng.choice([1, 3, 4, 10, 50]))]
    rng.shuffle(pool)
    texts = [" ".join(pool[i::20]).replace("aa", "aA") for i in range(20)] + [None, "", "1 2", " ".join(pool[::20])]
    docs = spark.createDataFrame([(text, 0) for text in texts], "text string, word int").repartition(4)
    found = sorted(map(tuple, spelling.spelling_variants(docs).collect()))
    assert len(found) > 100 and found == plain_variants(texts)


@pytest.mark.parametrize("is_reversed", [False, True])
def test_large_groups_are_searched_in_blocks(monkeypatch, is_reversed):
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(5, 7))) for _ in range(500)})
    table = pa.table({"word": words, "n": [rng.randrange(3, 9) for _ in words], "searched": [i % 3 > 0 for i in range(len(words))]})

    def search():
        found = {}
        for batch in spelling._near_words(table, is_reversed):
            for row in batch.to_pylist():
                n_near, best = found.get(row["word"], (0, (0, "")))
                own = (-row["form_n"], row["form"]) if row["form"] else (0, "")
                found[row["word"]] = (n_near + row["n_near"], min(best, own))
        return found

    whole = search()
    monkeypatch.setattr(spelling, "_INDEXED", 7)
    monkeypatch.setattr(spelling, "_QUERIES", 50)
    assert search() == whole and len(whole) == table["searched"].to_pylist().count(True) and any(n for n, _ in whole.values())


def test_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
