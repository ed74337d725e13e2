"""Reading the text corpus and tagging its lines.

The corpus is a folder tree of text files named ``ll_CC.medium.txt``
(language, country, medium - for example ``de_DE.news.txt``). Two entry
points give the same line table:

* :func:`read_corpus_files` scans such a tree recursively with
  ``spark.read.text`` and numbers the lines of every file.
* :func:`corpus_from_ingest` starts from an ingest table with one row per
  loaded line (``path``, ``line_no``, ``text``), keeps the corpus files and
  collapses lines that were loaded twice.

:func:`tag_source` then derives ``lang``, ``country`` and ``source`` from the
file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.functions.bits import bitmap_table, is_set, with_part

# File name of a corpus file: two lower-case letters, underscore, two
# upper-case letters, a dot, a medium name without dots or slashes, ".txt".
CORPUS_FILE_NAME = r"^([a-z]{2})_([A-Z]{2})\.([^./]+)\.txt$"

# Hadoop glob that pre-selects candidate files during discovery; the exact
# pattern above is applied to the file name afterwards.
CORPUS_FILE_GLOB = "[a-z][a-z]_[A-Z][A-Z].*.txt"

# Bits that tell re-loaded lines from others: 2**29 take 64 MB.
RELOADED_BITS = 1 << 29

# Splits for each core from which lines are left where they were read.
EVEN_SPLITS = 4


def file_name(path: str = "path") -> F.Column:
    """Last component of a slash-separated path."""
    return F.regexp_extract(F.col(path), "([^/]*)$", 1)


def is_corpus_path(path: str = "path") -> F.Column:
    """True when the file name has the corpus form ``ll_CC.medium.txt``."""
    return file_name(path).rlike(CORPUS_FILE_NAME)


def _reloaded_line_bits(corpus: DataFrame) -> DataFrame:
    """Which lines were loaded more than once, as bitmaps of hashed keys: ``bucket, bits``.

    Only 64-bit hashes of ``(path, line_no)`` are shuffled to find them. A
    line's hash picks one of ``RELOADED_BITS`` bits, so the table is at most
    64 MB whatever the corpus size, and can be broadcast.
    """
    hashes = corpus.select(F.xxhash64("path", "line_no").alias("hash"))
    repeated = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("loads")).where("loads > 1")
    bit = F.pmod("hash", F.lit(RELOADED_BITS))
    return bitmap_table(repeated, bit)


def corpus_from_ingest(ingest: DataFrame) -> DataFrame:
    """Corpus lines from an ingest table: ``path, line_no, text``.

    Rows of files outside the corpus pattern are dropped. Lines that were
    loaded more than once carry the same path and line number, so one row
    per ``(path, line_no)`` is kept, with its non-null text if any copy has
    one. The text is left exactly as stored.

    Copies are rare, so texts are not shuffled to find them: bitmaps built
    from the keys alone tell which lines may have copies. Those are grouped,
    and all others pass through as they were read. A line that shares its
    bit with another one is grouped for nothing, which changes no result;
    that becomes common only beyond some hundred million re-loaded lines.
    The lines of a language lie in few splits, so unless there are many splits
    for each core, lines are dealt out evenly first.
    """
    corpus = ingest.where(is_corpus_path("path")).select("path", "line_no", "text")
    cores = ingest.sparkSession.sparkContext.defaultParallelism
    bit = F.pmod(F.xxhash64("path", "line_no"), F.lit(RELOADED_BITS))
    marked = with_part(corpus, bit, _reloaded_line_bits(corpus)).select("path", "line_no", "text", is_set(bit).alias("reloaded"))
    single = marked.where(~F.col("reloaded")).select("path", "line_no", "text")
    merged = marked.where("reloaded").groupBy("path", "line_no").agg(F.max("text").alias("text"))
    splits = ingest.select("line_no").rdd.getNumPartitions()
    if splits < EVEN_SPLITS * cores:
        single = single.repartition(cores if splits < cores else EVEN_SPLITS * cores, "path", "line_no")
    return single.unionByName(merged)


def read_corpus_files(spark: SparkSession, root: str, glob: str = CORPUS_FILE_GLOB) -> DataFrame:
    """Scan a corpus folder tree as ``path, line_no, text`` (line_no is 0-based).

    Files are found recursively by ``glob`` and then filtered by the exact
    corpus pattern. Line numbers are exact without reading a file in one
    task: each input split numbers its own lines, and the split offsets come
    from a small table of line counts per split.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("text"),
        )
    )
    # Within one partition the ids grow by one per row in file order, so the
    # position in a split is the distance to the split's first id.
    split_start = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("split_lines")
    )
    offsets = split_start.withColumn(
        "line_offset",
        F.coalesce(
            F.sum("split_lines").over(
                Window.partitionBy("file_path")
                .orderBy("block_start")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    lines = raw.join(offsets, ["file_path", "block_start"]).select(
        # Spark gives paths URL-encoded; a plus sign stands for itself there.
        F.url_decode(F.replace(F.regexp_replace("file_path", "^file:", ""), F.lit("+"), F.lit("%2B"))).alias("path"),
        (F.col("line_offset") + F.col("row_id") - F.col("first_id")).alias("line_no"),
        "text",
    )
    return lines.where(is_corpus_path("path"))


def tag_source(lines: DataFrame) -> DataFrame:
    """Add ``lang``, ``country`` and ``source`` from the file name.

    ``en_US.blogs.txt`` gives lang ``en``, country ``US`` and source
    ``US.blogs``. Lines whose file name does not match are dropped.
    """
    name = file_name("path")
    return (
        lines.where(name.rlike(CORPUS_FILE_NAME))
        .withColumn("lang", F.regexp_extract(name, CORPUS_FILE_NAME, 1))
        .withColumn("country", F.regexp_extract(name, CORPUS_FILE_NAME, 2))
        .withColumn(
            "source",
            F.concat(
                F.regexp_extract(name, CORPUS_FILE_NAME, 2),
                F.lit("."),
                F.regexp_extract(name, CORPUS_FILE_NAME, 3),
            ),
        )
    )


def union_sources(tagged: DataFrame) -> DataFrame:
    """The line table keyed by source: ``doc_id, line_no, lang, text``.

    Identical texts on different lines stay separate rows.
    """
    return tagged.select(F.col("source").alias("doc_id"), "line_no", "lang", "text")


def filter_language(tagged: DataFrame, lang: str = "en") -> DataFrame:
    """Lines of one language (compared case-insensitively), all countries."""
    return union_sources(tagged.where(F.col("lang") == F.lit(lang.lower())))


def corpus_languages(tagged: DataFrame) -> DataFrame:
    """Distinct languages that have at least one corpus line."""
    return tagged.select("lang").distinct()
