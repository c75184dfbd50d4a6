"""Find known licences by the digest of their canonical text.

Texts are brought to one form: copyright lines go, letters become lower case,
equivalent spellings and phrases become one, and punctuation and white space
disappear.
The digest of what is left is joined to those of the known licences. A whole
document is looked up, and so is each of its lines, as a notice is often one
line of a longer text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import documents
from churnlab.llm.license_texts import KNOWN_LICENSES

# Spellings that count as equal, the second taken for the first; matched after lower-casing.
EQUIVALENT = [("licence", "license"), ("sub-license", "sublicense"), ("https", "http"), ("&", "and"),
              ("copyright owner", "copyright holder"), ("organisation", "organization"), ("non-commercial", "noncommercial"),
              *((f"{digit}+", f"{digit} or later") for digit in "0123")]
# Phrases that announce the name of a licence at the start of a text; they count as "licensed under".
ANNOUNCED = (r"^[^\p{L}\p{N}]*(?:(?:spdx-license-identifier|licen[cs]e): *|(?:(?:this|the|all)(?: [\p{L}-]+){1,3} (?:is|are) )?"
             r"(?:licen[cs]ed|released|distributed|published|provided|(?:made )?available|dedicated to the public domain) under )"
             r"(?:the terms of )?(?:the |an? )?")
# A line that only names a copyright holder and years, or reserves all rights.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n(©]*(?:copyright|\(c\)|©)(?=[^\n]*(?:\d{4}|<year>|\[year\]|[\[{]yyyy[\]}]|©|\(c\)))[^\n]*$|^\W*all rights reserved\W*$"


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical form of a text; null where no letter or digit is left."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    plain = F.regexp_replace(plain, ANNOUNCED, "licensed under ")
    for other, usual in EQUIVALENT:
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", F.sha2(plain, 256))


def license_table(spark: SparkSession, known: Iterable[tuple[str, str]]) -> DataFrame:
    """Digests of ``known`` (licence, text) pairs, one row each."""
    texts = spark.createDataFrame(list(known), "license string, known_text string")
    return texts.select("license", canonical_digest(F.col("known_text")).alias("digest")).dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences that each document is, or names in a line of its own.

    Reads ``doc_id`` and ``text``; ``known`` has ``license`` and ``digest``. Returns one row
    per input row: ``doc_id``, ``license`` (of the whole text, or null), ``notices``
    (licences of single lines, sorted, each once) and ``n_notices`` (lines that
    matched). Null and empty texts match nothing. Spark sends ``known`` to all
    tasks only while it finds it small.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    # Part 0 is the whole text, the others are its lines; a text of one line is both.
    parts = rows.select("row", "doc_id", F.posexplode_outer(F.concat(F.array("text"), F.split("text", "[\r\n]+"))).alias("part", "piece"))
    matched = parts.withColumn("digest", canonical_digest(F.col("piece"))).join(known, "digest", "left")
    line = F.when(F.col("part") > 0, F.col("license"))
    return (matched.groupBy("row", "doc_id")
            .agg(F.max(F.when(F.col("part") == 0, F.col("license"))).alias("license"),
                 F.sort_array(F.collect_set(line)).alias("notices"), F.count(line).alias("n_notices"))
            .drop("row"))


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licences and licence notices in all documents."""
    return find_licenses(documents(spark, base_dir), license_table(spark, KNOWN_LICENSES))
