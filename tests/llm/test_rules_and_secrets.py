"""Quality rules and secret scans against plain Python versions, on texts made up for the tests."""

import random
import re

import pytest

from tidemart.llm import quality_rules, secrets

WORDS = "alpha Beta, gamma déjà #1 $ 50% | x y z ñandú 🙂a under_score".split(" ")


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [None, "", " ", "\n\n", "one", "\x0b\x1cword\x0c", "a b c d e a b c d e", "x " * 40, "same\nsame\n same\n\nsame"]
    for _ in range(60):
        words = [rng.choice(WORDS) for _ in range(rng.randint(1, 80))]
        cut = rng.randrange(len(words))
        words += words[cut:cut + rng.randint(0, 30)]
        texts.append("".join(word + rng.choice([" ", " ", "\n", "\t", "  "]) for word in words))
    return texts + texts[:3]


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_counts_match_plain_version(spark):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(i, text, None, "extra") for i, text in enumerate(texts)],
                                 "doc_id long, text string, source string, lines string")
    found = {row[0]: tuple(row[1:7]) for row in quality_rules.quality_rules(docs).collect()}
    assert found == {i: counts(text) for i, text in enumerate(texts)}


def test_common_lines_are_taken_out_but_not_those_of_copies(spark):
    rng = random.Random(2)

    def prose(words):
        return " ".join(rng.choice("abcdefghij") + str(rng.random())[2:6].translate(str.maketrans("0123456789", "klmnopqrst"))
                        for _ in range(words))

    menu = "home shop about us contact terms of use and privacy sitemap"
    rows = [(i, f"{menu}\n{prose(30)}\n{prose(30)}", "a") for i in range(20)]
    rows += [(100 + i, f"{menu.upper()} {i}\nsold out", "a") for i in range(2)]
    rows += [(200, f"{menu}\nsold out", "b")]
    copied = f"{prose(30)}\n{prose(30)}"
    rows += [(300 + i, copied, "a") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row.doc_id: row for row in quality_rules.quality_rules(docs, most_documents=5).collect()}
    assert {i for i, row in found.items() if not row.kept} == {100, 101}
    assert found[0].words_left == 60 and found[300].words_left == 60 and found[200].words_left == found[200].n_words


def test_near_copies_do_not_make_their_own_lines_common(spark):
    rng = random.Random(4)
    article = "\n".join(" ".join(str(rng.random())[2:8].translate(str.maketrans("0123456789", "klmnopqrst")) for _ in range(40))
                        for _ in range(3))
    docs = spark.createDataFrame([(i, f"{article}\nread by visitor {chr(97 + i)}", "a") for i in range(20)],
                                 "doc_id long, text string, source string")
    found = quality_rules.quality_rules(docs, most_documents=5).collect()
    assert len(found) == 20 and all(row.kept and row.words_left == 124 for row in found)


def test_pages_that_share_their_longest_line_are_different_documents(spark):
    notice = "all rights reserved " * 20
    letters = "abcdefghijkl"
    docs = spark.createDataFrame([(i, f"{notice}\npage {letter} has few words", "a") for i, letter in enumerate(letters)],
                                 "doc_id long, text string, source string")
    found = quality_rules.quality_rules(docs, most_documents=5).collect()
    assert len(found) == 12 and all(row.words_left == 5 and not row.kept for row in found)


def test_lines_of_numbers_are_compared_as_they_are(spark):
    rng = random.Random(3)
    rows = [(i, f"{' '.join(rng.choices(['red', 'green', 'blue', 'grey', 'pink'], k=12))} {i}\n{i}.", "a") for i in range(30)]
    rows += [(100 + i, "\n".join(str(rng.random()) for _ in range(160)), host) for i, host in enumerate("ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row.doc_id: row for row in quality_rules.quality_rules(docs, most_documents=5).collect()}
    assert all(found[i].kept and found[i].words_left == 160 for i in (100, 101))


def test_a_large_host_needs_more_documents_for_a_common_line(spark):
    texts = [("thank you for your visit today\n" if i < 20 else "") + f"page {chr(97 + i // 26)} {chr(97 + i % 26)} has few words" for i in range(200)]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, source string")
    for share, removed in ((0.05, True), (0.2, False)):
        row = quality_rules.quality_rules(docs, most_documents=5, most_share=share).filter("doc_id = 0").first()
        assert (row.words_left < row.n_words) == removed


def plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    text, spans = text or "", []
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    spans += [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_base_spans_match_plain_version(spark):
    # Made-up credentials: none of them opens anything.
    parts = ["password=", "Secret : '", 'api_key="', "token", "TOKEN=", "apikey=", "abcdef", "x", "AKIA", "ABCDEFGHIJKLMNOP", "AKIAQ",
             "0123456789abcdef", "deadbeefdeadbeef", " ", "\n", "🙂", "é", "secret=token:abcdefg", ":", "=", '"']
    rng = random.Random(3)
    texts = [None, "", "token=0123456789abcdef01234567"] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300)]
    docs = spark.createDataFrame([(i, text, "a") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    rows = secrets.find_secrets(docs).select("doc_id", "base", secrets.join_spans(secrets.F.col("base"))).collect()
    assert len(rows) == len(texts)
    for doc_id, base, joined in rows:
        wanted = plain_spans(texts[doc_id])
        assert sorted((x.start, x.kind, x.end) for x in base) == wanted
        assert joined == ",".join(f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end in wanted)


def test_a_text_of_very_many_strings(spark):
    strings = [f"{i:024x}" for i in range(200_000)]
    row = secrets.find_secrets(spark.createDataFrame([(1, " ".join(strings), "a")], "doc_id long, text string, source string")).first()
    assert sorted((x.start, x.end) for x in row.base) == [(25 * i, 25 * i + 24) for i in range(200_000)]


def test_owner_specific_strings_look_live_and_copied_examples_do_not(spark):
    # Made-up credentials: none of them opens anything.
    example, own, opaque = "password=exampleExample1", "password=Zq81kLm20xPw", "Bearer qWERty12345uiopASDfgh678"
    rows = [(i, f"see {example} here, page {i}", f"owner{i}") for i in range(5)]
    rows += [(10, f"{own} and {opaque}", "owner1"), (11, f"{own}", "owner1"), (12, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row.doc_id: row for row in secrets.find_secrets(docs).collect()}
    assert all(not found[i].live and len(found[i].base) == 1 for i in range(5))
    assert [x.kind for x in sorted(found[10].spans, key=lambda x: x.start)] == [0, 3]
    assert len(found[10].live) == 2 and len(found[11].live) == 1 and found[12].spans == []


def test_copies_of_a_document_and_pages_of_one_owner_keep_a_key_live(spark):
    # Made-up credentials: none of them opens anything.
    copied, repeated = "Bearer qWERty12345uiopASDfgh678", "Bearer zXCVbn67890lkjhGFDsa4321"
    rows = [(i, f"use {copied}", f"owner{i}") for i in range(8)]
    rows += [(100 + i, f"page {i}: {repeated}", "owner1") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert all([x.kind for x in row.live] == [3] and len(row.spans) == 1 for row in secrets.find_secrets(docs).collect())


@pytest.mark.parametrize("operator", [quality_rules.quality_rules, secrets.find_secrets])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


