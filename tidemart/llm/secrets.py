"""Secret scans with the help of how far a string has spread over the corpus.

Patterns find assignments to password-like names, access keys and long hex strings.  Other long strings of
letters and digits only look like credentials.  Who else holds the same string tells them apart: an example
from a manual is copied by many owners, a live key stays with the one it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import cut_lineage

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS = (r"AKIA[A-Z0-9]{16,}", 0, 20)
HEX = (r"[0-9a-f]{24,}", 0, 24)
#: Long runs of letters and digits with at least one of each.
OPAQUE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}", 0, 20)
RULES = (ASSIGN, ACCESS, HEX, OPAQUE)
KINDS = ("assign", "access", "hex", "owned")
_OWNED = KINDS.index("owned")


def find_matches(text: Column, kind: int, pattern: str, group: int) -> Column:
    """All matches of a pattern: kind, number, code points since the match before (skip), own ones (size), and the group."""
    found = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    matches = F.transform(found, lambda match, number: F.struct(
        F.lit(kind).alias("kind"), number.alias("number"), F.length(match["gap"]).alias("skip"), F.length(match["whole"]).alias("size"),
        match["value"].alias("value")))
    return F.when(text.rlike(pattern), F.filter(matches, lambda match: match["size"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:int,number:int,skip:int,size:int,value:string>>"))


def place_spans(rows: DataFrame) -> DataFrame:
    """row, kind, start, end and value of each match that is long enough; other strings that touch no base span.

    The lengths of a document's earlier matches and gaps add up to a position.
    """
    of_kind = Window.partitionBy("row", "kind").orderBy("number")
    least = F.get(F.array(*(F.lit(rule[2]) for rule in RULES)), F.col("kind"))
    spans = (rows.select("row", F.inline("matches")).withColumn("end", F.sum(F.col("skip") + F.col("size")).over(of_kind).cast("int"))
             .withColumn("start", F.col("end") - F.col("size")).filter(F.length("value") >= least))
    is_base, before = F.col("kind") != _OWNED, (Window.unboundedPreceding, -1)
    forwards = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(*before)
    backwards = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(*before)
    touched = (F.max(F.when(is_base, F.col("end"))).over(forwards) > F.col("start")) | (
        F.min(F.when(is_base, F.col("start"))).over(backwards) < F.col("end"))
    return spans.withColumn("touched", F.coalesce(touched, F.lit(False))).filter(is_base | ~F.col("touched")).select(
        "row", "kind", "start", "end", "value")


def join_spans(spans: Column) -> Column:
    """kind:start:end of the spans by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, owner: str = "source", most_owners: int = 4) -> DataFrame:
    """One row per document: doc_id, base spans of the three patterns, all spans, and those that look live.

    A string looks live unless more than most_owners owners hold it, each in a text of its own: copies of one text
    count for one owner, and how often an owner repeats a string plays no part.  All matches of the
    patterns are reported whether they look live or not; other opaque strings only if they do, as kind "owned".
    Null texts count as empty; a null owner counts as none.  Repeated rows get the same result.
    """
    text = F.coalesce("text", F.lit(""))
    matches = F.concat(*(find_matches(text, kind, *rule[:2]) for kind, rule in enumerate(RULES)))
    rows = cut_lineage(docs.select("doc_id", F.col(owner).alias("owner"), F.xxhash64("text").alias("copy_of"), matches.alias("matches"))
                       ).withColumn("row", F.monotonically_increasing_id())
    spans = cut_lineage(place_spans(rows))
    strings = spans.join(rows.select("row", "owner", "copy_of"), "row").withColumn("string", F.sha2("value", 256))
    spread = (strings.groupBy("string", "copy_of").agg(F.min("owner").alias("owner"))
              .groupBy("string").agg(F.countDistinct("owner").alias("owners")).filter(F.col("owners") <= most_owners))
    judged = strings.join(spread.select("string", F.lit(True).alias("is_live")), "string", "left")
    span, is_base, is_live = F.struct("start", "kind", "end", "value"), F.col("kind") != _OWNED, F.coalesce("is_live", F.lit(False))
    lists = {"base": is_base, "live": is_live, "spans": is_base | is_live}
    found = judged.groupBy("row").agg(*(F.collect_list(F.when(wanted, span)).alias(name) for name, wanted in lists.items()))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return rows.select("row", "doc_id").join(found, "row", "left").select("doc_id", *(F.coalesce(name, none).alias(name) for name in lists))
