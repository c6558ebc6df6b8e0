"""Rank documents for short texts by the words they share, rare words counting most.

The terms of all items belong to successive owners, rarest terms first. Bundles
of items travel from owner to owner. Each bundle meets the owner's postings and
adds their integer contributions to its accumulators, one per document found so
far. An accumulator ends as soon as the terms still to come cannot lift its
document among the best any more, so frequent terms, which nearly every document
holds, touch only few accumulators.

Documents are dealt into slots of bounded size, and a bundle has a traveller in
each slot, so no task holds all documents of an item.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitlens.llm import symbols
from visitlens.llm.rows import map_texts
from visitlens.llm.stored import stored

TOP = 20
#: Terms in up to this share of the documents belong to the owner; the last one has the rest.
OWNERS = (0.001, 0.01, 0.1, 1.0)
#: Postings in a slot and pairs of item and term in a bundle, on average.
SLOT_POSTINGS = 500_000
BUNDLE_TERMS = 20_000
#: Places in the table of checksums that tells tasks which terms are asked for.
CHECKSUMS = 1 << 22

#: Digits, A-Z, a-z and everything beyond ASCII belong to terms.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

_TRAVELLER = (
    "bundle long, slot long, item long, terms array<struct<owner: int, code: long, times: long, most: long>>, "
    "rows array<long>, ids array<long>, scores array<long>"
)


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in order, A-Z lower-cased; none for a null."""
    return _TERM.findall(symbols.as_bytes(text).lower())


def count_terms(texts: DataFrame, keep: list[str], text: str, wanted: Broadcast | None = None) -> DataFrame:
    """Per text: ``n_terms``, and its distinct ``terms`` with their ``counts``.

    With ``wanted``, a table of checksums, most terms that nobody asks for are left out.
    """

    def make() -> Callable[[list], list]:
        table = wanted.value if wanted else None

        def compute(texts: list) -> list:
            sizes, terms, counts = [], [], []
            for body in texts:
                found = Counter(terms_of(body))
                sizes.append(found.total())
                if table:
                    found = {t: n for t, n in found.items() if table[zlib.crc32(t) % CHECKSUMS]}
                terms.append(list(found))
                counts.append(list(found.values()))
            return [sizes, terms, counts]

        return compute

    return map_texts(texts, text, keep, "n_terms long, terms array<binary>, counts array<long>", make)


def _checksums(terms: DataFrame) -> Broadcast:
    """A table, of fixed size, of the checksums that the terms have."""
    table = bytearray(CHECKSUMS)
    for place in terms.select((F.crc32("term") % CHECKSUMS).alias("place")).distinct().toPandas()["place"]:
        table[place] = 1
    return terms.sparkSession.sparkContext.broadcast(bytes(table))


def _stage(owner: int, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Let the bundle's items of one slot meet the postings of one owner."""
    schema = to_arrow_schema(StructType.fromDDL(_TRAVELLER))

    def meet(items: pa.Table, postings: pa.Table) -> pa.Table:
        code, row, doc, value = (postings.column(c).to_numpy() for c in ("code", "row", "id", "value"))
        order = np.argsort(code, kind="stable")
        code, row, doc, value = code[order], row[order], doc[order], value[order]
        codes, starts = np.unique(code, return_index=True)
        ends = np.searchsorted(code, codes, side="right")
        span = {c: slice(a, b) for c, a, b in zip(codes.tolist(), starts.tolist(), ends.tolist(), strict=True)}
        places, place = np.unique(row, return_inverse=True)
        id_at = np.zeros(len(places), dtype=np.int64)
        id_at[place] = doc
        made = []
        for item in items.to_pylist():
            now = [t for t in item["terms"] if t["owner"] == owner]
            later = [t for t in item["terms"] if t["owner"] > owner]
            score = np.zeros(len(places), dtype=np.int64)
            for term in now:
                if term["code"] in span:
                    at = span[term["code"]]
                    score[place[at]] += term["times"] * value[at]
            rows, ids, scores = (np.array(item[c], dtype=np.int64) for c in ("rows", "ids", "scores"))
            # Add this owner's part to known documents, then append those it finds first.
            if len(places) and len(rows):
                at = np.minimum(np.searchsorted(places, rows), len(places) - 1)
                known = places[at] == rows
                scores[known] += score[at[known]]
                score[at[known]] = 0
            new = np.flatnonzero(score)
            rows, ids, scores = np.append(rows, places[new]), np.append(ids, id_at[new]), np.append(scores, score[new])
            if len(scores) > top:
                # What the later terms can add at most decides who may still get among the best.
                reach = scores + sum(t["times"] * t["most"] for t in later)
                best = np.flatnonzero(reach >= np.partition(scores, -top)[-top])
                if not later:
                    best = best[np.lexsort((rows[best], ids[best], -scores[best]))][:top]
                rows, ids, scores = rows[best], ids[best], scores[best]
            made.append({**item, "terms": later, "rows": rows.tolist(), "ids": ids.tolist(), "scores": scores.tolist()})
        return pa.Table.from_pylist(made, schema=schema)

    return meet


def search(
    docs: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: item, ``rank``, document and ``score``.

    A term's weight falls with the number of documents that hold it; its
    contribution rises with its occurrences in a document and falls with the
    document's length. Sums are exact integers. Equal scores rank by ascending id.

    Items with the same id are one item: repeated rows count once, different
    texts are joined. Items and documents need integer ids; those with a null id
    cannot be named and are not listed, though such documents count in all
    statistics. Documents that share an id are ranked one by one. Null and empty
    texts match nothing; without any match the result is empty.
    """
    asked = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("item is not null").distinct()
    pairs = count_terms(asked, ["item"], "text").select("item", F.inline(F.arrays_zip("terms", "counts")))
    pairs = stored(pairs.groupBy("item", F.col("terms").alias("term")).agg(F.sum("counts").alias("times")))
    terms = pairs.select("term").distinct()

    plain = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    found = stored(count_terms(plain, ["row", "id"], "text", _checksums(terms)))
    n_docs, n_terms = found.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    postings = found.select("row", "id", "n_terms", F.inline(F.arrays_zip("terms", "counts"))).withColumnsRenamed({"terms": "term", "counts": "tf"})
    held = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("tf").alias("most_tf")).join(terms, on="term", how="left_semi")
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    share = F.col("df") / F.lit(max(1, n_docs))
    owner = F.when(share <= OWNERS[0], 0).when(share <= OWNERS[1], 1).when(share <= OWNERS[2], 2).otherwise(3)
    # The shortest possible document bounds what a term can add.
    most = F.expr("weight * ((1000000000 * most_tf) div (1000 * most_tf + 900))")
    weights = stored(
        held.select("term", "df", "most_tf", weight.alias("weight"), owner.alias("owner"), F.monotonically_increasing_id().alias("code")).withColumn("most", most)
    )

    n_pairs, n_postings = pairs.count(), weights.agg(F.coalesce(F.sum("df"), F.lit(0))).first()[0]
    bundles, slots = ceil(n_pairs / BUNDLE_TERMS) or 1, ceil(n_postings / SLOT_POSTINGS) or 1
    bundled = pairs.join(weights, on="term").withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(bundles)))
    lists = bundled.groupBy("bundle", "item").agg(F.collect_list(F.struct("owner", "code", "times", "most")).alias("terms"))
    none = F.array().cast("array<long>")
    travellers = lists.select(
        "bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"), "item", "terms",
        none.alias("rows"), none.alias("ids"), none.alias("scores"),
    )

    asking = stored(bundled.select("term", "bundle", "code", "owner", "weight").distinct())
    length = F.expr(f"75 + (25 * n_terms * {n_docs}L) div {max(1, n_terms)}L")
    value = F.expr("weight * ((1000000000 * tf) div (1000 * tf + 12 * length))")
    slot = F.pmod(F.xxhash64("row"), F.lit(slots)).alias("slot")
    named = postings.where("id is not null")
    for number in range(len(OWNERS)):
        met = named.join(asking.where(F.col("owner") == number), on="term").withColumn("length", length)
        met = met.select("bundle", slot, "code", "row", "id", value.alias("value"))
        keys = ["bundle", "slot"]
        travellers = travellers.groupBy(*keys).cogroup(met.groupBy(*keys)).applyInArrow(_stage(number, top), _TRAVELLER)

    best = travellers.select("item", F.inline(F.arrays_zip("rows", "ids", "scores"))).where("scores > 0")
    order = Window.partitionBy("item").orderBy(F.desc("scores"), "ids", "rows")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(item_id), "rank", F.col("ids").alias(doc_id), F.col("scores").alias("score"))


def documents_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return search(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
