"""Exact duplicates: equal texts are grouped by digest and the largest doc_id of each group stays.

A few texts can make up a large share of a crawl, so the work is split.  A Misra-Gries
sketch (Spark's ``approx_top_k``) names the digests that may be frequent; their exact
sizes and winners, at most ``heavy`` rows, are broadcast, and their copies are settled
where they lie.  All other digests belong to small groups and are shuffled as usual.
Only digests move, never texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import staged


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.  Pure ASCII text takes the faster built-in."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(docs: DataFrame, heavy: int = 1000, tracked: int = 10_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the decision on it.

    Returns doc_id, keep_id (the doc_id that stays), group_size, kept, text_sha256.  A NULL
    text equals an empty one.  Rows that share text and doc_id stay or go together.  A NULL
    doc_id is smaller than any other.  Other columns of ``docs`` are ignored.

    ``tracked`` counters find every text that makes up more than 1/tracked of the rows;
    ``heavy`` (at most ``tracked``) bounds what is broadcast.
    """
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    digests = staged(docs.select("doc_id", F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "digests")

    frequent = (digests.select(F.hex("digest").alias("name"))
                .agg(F.expr(f"approx_top_k(name, {heavy}, {tracked})").alias("top"))
                .select(F.explode("top.item").alias("name")).select(F.unhex("name").alias("digest")))
    verdict = (F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    winners = staged(digests.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest").agg(*verdict),
                     "frequent-digests")

    settled = digests.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .select("digest", "doc_id", F.max("doc_id").over(same).alias("keep_id"),
                    F.count(F.lit(1)).over(same).alias("group_size")))
    return settled.select(rest.columns).unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
