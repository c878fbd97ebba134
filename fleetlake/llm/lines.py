"""Removal of boilerplate lines by the number of sites that repeat them.

A HyperLogLog sketch per line counts the distinct sites that show it.  Where
the estimate is too close to the threshold to decide, the sites are counted
exactly.  An article copied to many sites spreads its lines as widely as a
notice, a menu or a licence text.  What tells them apart is the company:
boilerplate also stands on pages that have mostly text of their own, so only
those count as evidence.  The lines they prove to be boilerplate go from every
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import free_names, read_table, stored

_SALTS = 32


def bare(line: Column) -> Column:
    """A line without surrounding white space."""
    return F.trim(line, F.lit(" \t\r\f\v"))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, site, page_chars, key, chars`` of every different line that is
    not blank; documents without a source count as one site of their own."""
    different = F.array_distinct(F.transform(F.split("text", "\n"), bare))
    lines = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), different.alias("lines"))
             .select("doc_id", "site", F.char_length(F.array_join("lines", "")).alias("page_chars"),
                     F.explode("lines").alias("line")))
    return (lines.where("line <> ''")
            .select("doc_id", "site", "page_chars", F.xxhash64("line").alias("key"), F.char_length("line").alias("chars")))


def widespread_keys(lines: DataFrame, min_sites: int = 10, log_size: int = 12) -> DataFrame:
    """``key`` of every line shown by at least ``min_sites`` distinct sites.

    The sketches have 2**log_size registers; an estimate within four standard
    errors (one site at least) of the threshold is settled by exact counts.
    """
    margin = max(1.0, 4 * 1.04 / 2 ** (log_size / 2) * min_sites)
    spread = stored(lines.groupBy("key").agg(F.hll_sketch_agg("site", F.lit(log_size)).alias("sites"))
                    .select("key", F.hll_sketch_estimate("sites").alias("sites"))
                    .where(F.col("sites") >= min_sites - margin), "line-spread")
    near = spread.where(F.col("sites") <= min_sites + margin).select("key")
    exact = (lines.select("key", "site").join(near, "key", "left_semi").groupBy("key")
             .agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(F.col("sites") > min_sites + margin).select("key").union(exact.select("key"))


def _among(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """The lines whose key is listed.  A notice may stand in a third of all
    documents, so its rows are spread over salts; the list is small beside the
    lines."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).cast("int"))
    return salted.join(keys.select("key", salts.alias("salt")), ["key", "salt"]).drop("salt")


def remove_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """The documents with boilerplate lines taken out of ``text``.

    Boilerplate is what ``min_sites`` sites show on pages of which at least
    half is not shared so widely, however short the line.  All rows and columns
    stay, with ``lines_removed`` added at the end (it replaces a column of that
    name); so do blank lines, and null and empty texts.
    """
    lines = stored(_lines(docs), "lines")
    pages = stored(_among(lines, widespread_keys(lines, min_sites)).groupBy("doc_id", "site")
                   .agg(F.max("page_chars").alias("page_chars"), F.collect_set(F.struct("key", "chars")).alias("shared")),
                   "shared-lines")
    shared_chars = F.aggregate("shared", F.lit(0), lambda total, line: total + line["chars"])
    shared = pages.select("doc_id", "site", (2 * shared_chars <= F.col("page_chars")).alias("own"),
                          F.explode("shared.key").alias("key"))
    key, gone, rest = free_names(docs, "id", "found", "kept")
    found = (_among(shared, widespread_keys(shared.where("own"), min_sites))
             .groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("key").alias(gone)))
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(gone, F.xxhash64(bare(line))))
    joined = (docs.join(found, docs["doc_id"] == found[key], "left")
              .withColumn(rest, F.when(F.col(gone).isNotNull(), kept)))
    columns = [F.coalesce(F.array_join(rest, "\n"), "text").alias("text") if c == "text" else F.col(c)
               for c in docs.columns if c != "lines_removed"]
    removed = F.coalesce(F.size(F.split("text", "\n")) - F.when(F.col(rest).isNotNull(), F.size(rest)), F.lit(0))
    return joined.select(*columns, removed.alias("lines_removed"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that ten or more sites share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "lines_removed", "text")
