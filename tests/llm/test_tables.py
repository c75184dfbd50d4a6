"""Deduplication, URL rules, archives and licences on small tables made up for these tests."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnlab.llm import exact_dedup, licenses, url_rules, warc
from churnlab.llm.common import new_folder
from churnlab.llm.license_texts import KNOWN_LICENSES
from tests.llm.helpers import same_rows

DOCS = "doc_id long, text string, source string, key string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, nulls, blank texts, a very long text, and columns named like the operators' own."""
    rows = [(1, "a b", "x", "k"), (2, "a b", None, None), (3, "a  b", "x", "k"), (4, None, "x", "k"), (5, "", "y", "k"),
            (6, "é" * 100_000, "y", "k"), (7, "é" * 100_000, "y", "k"), (8, "A b", "x", "k"), (9, " ", "x", "k")]
    rows += [(i, "hot", "x", "k") for i in range(100, 400)]
    return spark.createDataFrame(rows, DOCS)


def test_exact_duplicates_equal_sql(spark, odd_docs):
    same_rows(exact_dedup.find_exact_duplicates(odd_docs), exact_dedup.EXACT_DUPLICATES_SQL, documents=odd_docs)
    assert exact_dedup.find_exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_rows_and_null_ids_share_a_verdict(spark):
    docs = spark.createDataFrame([(1, "a", "x", "k"), (1, "a", "x", "k"), (None, "a", "x", "k"), (None, "b", "x", "k")], DOCS)
    got = sorted(map(tuple, exact_dedup.find_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()), key=repr)
    assert got == sorted([(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)], key=repr)


def test_texts_that_share_a_hash_stay_apart(spark, odd_docs):
    lengths = lambda text: F.shiftleft(F.length(text).cast("long"), 58)  # equal for all texts of one length
    for frequent in (2, 1000):
        found = exact_dedup.find_exact_duplicates(odd_docs, hashed=lengths, capacity=1, frequent=frequent)
        same_rows(found, exact_dedup.EXACT_DUPLICATES_SQL, documents=odd_docs)


def test_documents_meet_only_texts_of_their_own_bucket(spark):
    texts = [(f"text {i % 250}",) for i in range(500)] + [("hot",)] * 300
    rows = spark.createDataFrame(texts, "text string").withColumn("key", F.xxhash64("text"))
    common, frequent = exact_dedup.assign_buckets(rows, capacity=50, frequent=100)
    assert {r.text for r in frequent.collect()} == {"hot"}
    owners = (common.withColumn("task", F.spark_partition_id()).groupBy("bucket")
              .agg(F.countDistinct("task").alias("tasks"), F.countDistinct("key").alias("n")).collect())
    assert len(owners) > 1 and all(o.tasks == 1 and o.n <= 50 for o in owners)


def test_dropping_copies_judges_rows_by_their_texts(spark):
    rows = [(1, "a", "x", "k"), (1, "b", "x", "k"), (2, "a", "y", "k"), (5, "c", "z", None), (5, "c", "z", None),
            (None, "d", "x", "k"), (None, "d", "x", "k"), (7, None, "x", "k"), (6, "", "x", "k")]
    docs = spark.createDataFrame(rows, DOCS)
    for frequent in (1, 1000):
        kept = exact_dedup.drop_exact_duplicates(docs, frequent=frequent)
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
            [(1, "b", "x", "k"), (2, "a", "y", "k"), (5, "c", "z", None), (None, "d", "x", "k"), (7, None, "x", "k")], key=repr)
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_archives_on_object_storage_use_the_scheme_arrow_knows():
    assert warc.arrow_uri("s3a://bucket/a") == "s3://bucket/a"
    assert warc.arrow_uri("hdfs://host/a") == "hdfs://host/a" and warc.arrow_uri("/a/s3a") == "/a/s3a"


def test_directory_splits_only_overfull_buckets(spark):
    # 64 keys whose first bits are 0, and one key with first bit 1.
    keys = spark.createDataFrame([(i << 52,) for i in range(64)] + [(-1,)], "key long")
    directory = {r.slot: r.bucket for r in exact_dedup.build_directory(keys, capacity=16).collect()}
    sizes = {}
    for i in range(64):
        bucket = directory[(i << 52) >> 48]
        sizes[bucket] = sizes.get(bucket, 0) + 1
    assert max(sizes.values()) <= 16 and len(sizes) == 4
    assert directory[65535] == 32768


def test_url_verdicts_equal_sql(spark):
    urls = [None, "", "no scheme", "http://", "http://a.net", "http://a.net/", "https://EXAMPLE.net/en/x?q#f", "http://anet/x",
            "http://example.net/en", "http://x.example.com/de/1", "http://x.org/fr/#a", "http://org/fr/", "http://a.org?u=http://b.net/",
            "ftp://É.NET/é", "http://example.net:80/en/", "http://a..net/en/", "http://" + "a." * 3000 + "net/" + "p" * 10_000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = url_rules.rule_table(spark, url_rules.SITE_RULES)
    same_rows(url_rules.judge_urls(pages, rules), url_rules.URL_VERDICTS_SQL, pages=pages)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_longest_rule_wins_and_ties_block(spark):
    rules = url_rules.rule_table(spark, [("b.c", "/", "allow"), ("c", "/xy", "block"), ("c", "/x", "block"), ("b.c", "/", "block"), (None, "/", "block")])
    pages = spark.createDataFrame([(1, "http://a.b.c/xyz"), (1, "http://a.b.c/xyz"), (2, "http://c/x")], "page_id long, url string")
    got = sorted((r.page_id, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect())
    assert got == [(1, "b.c/", "block"), (1, "b.c/", "block"), (2, "c/x", "block")]


@pytest.fixture(scope="module")
def odd_pages(spark):
    rows = [(1, "http://a/\r\nb", None), (2, None, ""), (3, "u", "x" * 99), (4, "u", "x" * 99), (5, "u", "x" * 100), (6, "u", "x" * 100),
            (7, "u", "é\r\n\r\n" * 5000), (8, "v", "é\r\n\r\n" * 5000), (9, "v", "Content-Length: 5\r\n\r\nWARC/1.1")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_round_trip(spark, odd_pages):
    folder = new_folder(spark, "archive-test")
    index = warc.write_archives(odd_pages, folder)
    records = warc.read_archives(index, folder)
    same_rows(records.drop("payload"), warc.ARCHIVED_PAGES_SQL, pages=odd_pages)
    stored = {r.page_id: bytes(r.payload).decode() for r in records.collect() if r.payload is not None}
    assert stored == {r.page_id: r.html or "" for r in odd_pages.collect() if r.page_id not in (6, 8)}
    chosen = warc.read_archives(index.filter(F.col("page_id") == 7), folder).collect()
    assert [r.page_id for r in chosen] == [7]
    assert warc.write_archives(odd_pages.limit(0), new_folder(spark, "archive-test")).count() == 0


def test_records_are_standard_gzip_members():
    record = warc.format_record(1, "http://a/", b"hello", "00", None, "2026-01-01T00:00:00Z")
    text = gzip.decompress(record + record).decode()
    assert text.count("WARC/1.1\r\nWARC-Type: response") == 2 and text.endswith("hello\r\n\r\n")


def test_neighbouring_ranges_are_read_together():
    far = warc.MERGE_GAP
    assert warc.merge_ranges([(0, 10), (10, 5), (far, 7), (3 * far, 1)]) == [(0, far + 7, 3), (3 * far, 3 * far + 1, 1)]


def test_licences_by_canonical_form(spark):
    mit = KNOWN_LICENSES[0][1]
    docs = spark.createDataFrame([
        (1, mit), (2, mit.upper().replace("\n", "\n\nCopyright (c) 2020 Some Person\n", 1)), (3, mit + " And more."),
        (4, "Prose.\n  released under the MIT licence \nMore prose.\nLicensed under CC-BY 4.0"), (5, None), (6, ""), (7, "!?\n..."),
        (8, "Released under the MIT License."), (8, "Released under the MIT License."), (9, "word " * 50_000)], "doc_id long, text string")
    known = licenses.license_table(spark, KNOWN_LICENSES)
    got = sorted((r.doc_id, r.license, tuple(r.notices), r.n_notices) for r in licenses.find_licenses(docs, known).collect())
    assert got == [(1, "MIT", (), 0), (2, "MIT", (), 0), (3, None, (), 0), (4, None, ("CC-BY-4.0", "MIT"), 2), (5, None, (), 0),
                   (6, None, (), 0), (7, None, (), 0), (8, "MIT", ("MIT",), 1), (8, "MIT", ("MIT",), 1), (9, None, (), 0)]


def test_long_licences_in_their_usual_forms(spark):
    folder = Path(licenses.__file__).parent / "license_files"
    texts = {path.stem: path.read_text() for path in folder.iterdir()}
    assert texts.keys() >= {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"}
    apache, gpl = texts["Apache-2.0"], texts["GPL-2.0-only"]
    old = "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"
    # Copies made up for this test: another year and holder, no appendix, no title, an old address.
    copies = [*texts.items(), ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2019 Some Company")),
              ("Apache-2.0", apache[:apache.index("APPENDIX")]), ("GPL-2.0-only", gpl[gpl.index("Preamble"):]),
              ("GPL-2.0-only", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", old)), (None, gpl[:9000])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(copies)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.find_licenses(docs, licenses.license_table(spark, KNOWN_LICENSES)).collect()}
    assert [got[i] for i in range(len(copies))] == [name for name, _ in copies]


def test_notices_in_other_words(spark):
    # Notices made up for this test.
    lines = {"This project is licensed under the terms of the MIT license.": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
             "# The source code is distributed under the GNU GPL v3+": "GPL-3.0-or-later", "License: GPLv2": "GPL-2.0-only",
             "Available under the Creative Commons Attribution 4.0 International License": "CC-BY-4.0", "A licence like MIT would do.": None}
    docs = spark.createDataFrame([(i, f"Prose.\n{line}\nProse.") for i, line in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.notices for r in licenses.find_licenses(docs, licenses.license_table(spark, KNOWN_LICENSES)).collect()}
    assert [got[i] for i in range(len(lines))] == [[name] if name else [] for name in lines.values()]
