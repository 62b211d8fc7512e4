"""Exact Jaccard self-join on word shingles, with near-duplicate grouping by connected components.

1. Exact duplicates are collapsed, and each distinct text gets signatures based on corpus-wide shingle counts.
2. A signature's leader is the first text that has it. All texts with a signature led by the same text form that
   leader's neighbourhood, so two similar texts always share a neighbourhood, and each text belongs to only a few.
3. Neighbourhoods are joined in tiles of bounded size. Candidate pairs are never shuffled.

Grouping needs only enough links to connect each component. Each slice of a large neighbourhood is first self-joined,
along with a few pilot texts replicated to all slices. Then only texts outside the neighbourhood's largest component are
compared with the rest, so the cost stays linear for large clusters of near duplicates or templated pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import InputError, require_at_least, require_columns
from linkloom.functions.ids import canonical_endpoints
from linkloom.llm.shingle_sets import LINK_SCHEMA, ShingleSets, find_links_in_tile
from linkloom.llm.tables import LookupTable, pack_rows, unpack_rows
from linkloom.llm.text import document_key, fingerprint, null_to_empty
from linkloom.operators.components import with_component
from linkloom.plans.hot_keys import HotKeys, with_group_totals
from linkloom.plans.scratch import materialize, materialize_with_metrics
from linkloom.plans.small_tables import union_by_name

# Texts with more copies than this are deduplicated before any text is shuffled.
_FEW_COPIES = 16

# Added to each set's shingle count when sizing slices, to bound the number of small sets per slice.
_SET_OVERHEAD = 250

# Approximate fraction of a slice filled by randomly sampled pilots. The text with the largest reach is always a pilot.
_PILOT_FRACTION = 1 / 16


class JaccardJoin:
    """Link documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text under `shingle_words` words is one shingle. Null or
    blank texts have no shingles and never match. Every row is a document, regardless of its id. Shingles are compared
    by 64-bit hash; `class_limits` and `slice_shingles` affect performance but never the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        class_limits: Sequence[int] = (32, 1024),
        slice_shingles: int = 400_000,
    ) -> None:
        require_columns(docs, "documents", "doc_id", "text")
        require_at_least(1, shingle_words=shingle_words, slice_shingles=slice_shingles)
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        if not 0 < self._threshold <= 1:
            raise InputError(
                f"threshold must be above 0 and at most 1, not {threshold!r}"
            )
        self._slice_shingles = slice_shingles

        rows = docs.select(
            "doc_id",
            document_key(),
            null_to_empty("text").alias("text"),
            *fingerprint(null_to_empty("text")),
        )
        self._members, metrics = materialize_with_metrics(
            rows.withColumn("bytes", F.octet_length("text") + 64).drop("text"),
            bytes=F.sum("bytes"),
        )
        texts = self._members.groupBy("high", "low").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
        frequent_texts = LookupTable.of(texts.filter(F.col("copies") > _FEW_COPIES))
        self._hot_texts = HotKeys.from_counts(
            frequent_texts.rows, ["high", "low"], "copies"
        )
        prefiltered = frequent_texts.join(
            rows, ["high", "low"], "left", ["doc_id"]
        ).filter("first IS NULL OR first = doc_id")
        shingler = ShingleSets(
            shingle_words, self._threshold, tuple(sorted(class_limits))
        )
        shingle_sets = shingler.run(
            prefiltered.select("high", "low", "text"), metrics["bytes"] or 0
        )
        self._sets = materialize(
            shingle_sets.withColumn("id", F.monotonically_increasing_id())
        )
        self._texts = self._sets.select("id", "high", "low", "n_shingles").join(
            texts, ["high", "low"]
        )
        self._neighbourhoods = self._find_neighbourhoods()

    def groups(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id, is_kept, document) for every input row.

        `component_id` is the smallest doc_id in the connected component, and is null only if all its ids are null.
        `is_kept` marks the one document in each component that has that id.
        """
        texts = materialize(with_component(self._texts, self._spanning_links()))
        sort_key = F.struct(F.col("first").isNull().alias("unnamed"), "first", "id")
        linked = with_group_totals(
            texts.filter(F.col("group").isNotNull()),
            ["group"],
            ["id"],
            keeper=F.min(sort_key),
        )
        rows = self._for_every_row(
            union_by_name(
                linked,
                texts.filter(F.col("group").isNull()).withColumn("keeper", sort_key),
            )
        )
        is_blank = F.col("n_shingles") == 0
        is_canonical = (F.col("id") == F.col("keeper.id")) & F.col("doc_id").eqNullSafe(
            F.col("keeper.first")
        )
        component = (
            F.when(is_blank, F.col("doc_id"))
            .otherwise(F.col("keeper.first"))
            .alias("component_id")
        )
        return rows.select(
            "doc_id",
            "n_shingles",
            component,
            (is_blank | is_canonical).alias("is_kept"),
            "document",
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct texts (doc_a, doc_b, similarity), using their `representatives` ids."""
        links = self._join_across(
            self._neighbourhoods.withColumns(
                {"label": F.col("id"), "settled": F.lit(False)}
            )
        )
        pairs = links.select(*canonical_endpoints("u", "v"), "similarity").distinct()
        for side in "uv":
            pairs = pairs.join(
                self._texts.select(
                    F.col("id").alias(side), F.col("first").alias(f"{side}_doc")
                ),
                side,
            )
        doc_ids = F.sort_array(F.array("u_doc", "v_doc"))
        return pairs.select(
            doc_ids[0].alias("doc_a"), doc_ids[1].alias("doc_b"), "similarity"
        )

    def representatives(self) -> DataFrame:
        """Return (doc_id, representative), mapping each non-blank row to the smallest id with identical text."""
        rows = self._for_every_row(self._texts.filter(F.col("n_shingles") > 0))
        return rows.select("doc_id", F.col("first").alias("representative"))

    def _for_every_row(self, texts: DataFrame) -> DataFrame:
        return self._hot_texts.join(self._members, texts, ["high", "low"], ["doc_id"])

    def _find_neighbourhoods(self) -> DataFrame:
        """Return (leader, id, reach, weight), pruning texts whose size or reach rules out all their neighbours."""
        postings = self._sets.select("id", F.explode("signatures").alias("signature"))
        leaders = postings.groupBy("signature").agg(
            F.min("id").alias("leader"), F.count("*").alias("holders")
        )
        leaders, metrics = materialize_with_metrics(
            leaders.filter(F.col("holders") > 1), most=F.max("holders")
        )
        hot_keys = HotKeys.from_counts(
            leaders, ["signature"], "holders", metrics["most"] or 0
        )
        assignments = (
            hot_keys.join(postings, leaders, ["signature"], ["id"])
            .select("leader", "id")
            .distinct()
        )
        members = materialize(
            assignments.join(self._sets.select("id", "n_shingles", "reach"), "id")
        )
        members = with_group_totals(
            members,
            ["leader"],
            ["id"],
            smallest=F.min("n_shingles"),
            widest=F.max("reach"),
        )
        candidates = members.filter("smallest <= reach AND n_shingles <= widest")
        return materialize(
            candidates.select(
                "leader",
                "id",
                "reach",
                (F.col("n_shingles") + _SET_OVERHEAD).alias("weight"),
            )
        )

    def _spanning_links(self) -> DataFrame:
        """Return links (u, v) that yield the same connected components as the full join."""
        aggs = {"slices": self._slices(F.lit(True)), "centre": F.max_by("id", "reach")}
        sliced = with_group_totals(self._neighbourhoods, ["leader"], ["id"], **aggs)
        sliced, metrics = materialize_with_metrics(sliced, most=F.max("slices"))
        is_sampled = (
            F.pmod(
                F.xxhash64("leader", "id"), F.ceil(F.col("slices") / _PILOT_FRACTION)
            )
            == 0
        )
        is_pilot = is_sampled | (F.col("id") == F.col("centre"))
        own_slice = F.array(F.pmod(F.xxhash64("id"), "slices"))
        target_slices = F.when(
            is_pilot, F.sequence(F.lit(0), F.col("slices") - 1)
        ).otherwise(own_slice)
        assigned = sliced.select(
            "leader",
            "id",
            F.col("id").alias("label"),
            F.explode(target_slices).alias("slice"),
        )
        links = materialize(
            self._join_tiles(assigned.withColumn("tile", F.col("slice")), spanning=True)
        )
        if (metrics["most"] or 0) <= 1:
            return links

        multi_slice = with_component(sliced.filter(F.col("slices") > 1), links)
        label = F.when(F.col("group").isNull(), F.col("id")).otherwise(
            F.xxhash64("group")
        )
        multi_slice = materialize(
            multi_slice.select("leader", "id", "weight", label.alias("label"))
        )
        sizes = multi_slice.groupBy("leader", "label").count()
        largest_components = LookupTable.of(
            sizes.groupBy("leader").agg(F.max_by("label", "count").alias("largest"))
        )
        flagged = largest_components.join(multi_slice, ["leader"], spread_by=["id"])
        flagged = materialize(
            flagged.withColumn("settled", F.col("label") == F.col("largest"))
        )
        return links.unionByName(self._join_across(flagged, spanning=True))

    def _join_across(self, members: DataFrame, spanning: bool = False) -> DataFrame:
        """Compare each member not flagged `settled` with the rest of its neighbourhood, one tile per pair of slices."""
        is_settled = F.col("settled")
        aggs = {
            "open_slices": self._slices(~is_settled),
            "settled_slices": self._slices(is_settled),
        }
        members = with_group_totals(members, ["leader"], ["id"], **aggs).filter(
            F.col("open_slices") > 0
        )
        n_open = F.col("open_slices")
        n_settled = F.col("settled_slices")
        id_hash = F.xxhash64("id")
        own_slice = F.when(is_settled, n_open + F.pmod(id_hash, n_settled)).otherwise(
            F.pmod(id_hash, n_open)
        )
        paired_slices = F.sequence(
            F.lit(0), F.when(is_settled, n_open).otherwise(n_open + n_settled) - 1
        )
        assigned = members.select(
            "leader",
            "id",
            "label",
            own_slice.alias("slice"),
            F.explode(paired_slices).alias("met"),
        )
        return self._join_tiles(
            assigned.withColumn(
                "tile", F.struct(*canonical_endpoints("slice", "met"))
            ).drop("met"),
            spanning,
        )

    def _slices(self, condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0))
            / self._slice_shingles
        )

    def _join_tiles(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold

        def find_links(tile: pa.Table) -> pa.Table:
            return find_links_in_tile(tile, threshold, spanning)

        with_shingles = assignments.join(
            self._sets.drop("high", "low").filter(F.size("signatures") > 0), "id"
        )
        return with_shingles.groupBy("leader", "tile").applyInArrow(
            find_links, LINK_SCHEMA
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep a single row per `JaccardJoin` group, choosing the smallest id. All blank documents are kept."""

    def find_duplicates() -> DataFrame:
        groups = (
            JaccardJoin(docs, shingle_words, threshold)
            .groups()
            .filter(F.col("n_shingles") > 0)
        )
        return (
            groups.groupBy("document", "is_kept")
            .count()
            .filter("NOT is_kept OR count > 1")
        )

    duplicates = LookupTable.computed(docs.sparkSession, find_duplicates)
    repeated = LookupTable.of(duplicates.rows.filter("is_kept")).join(
        pack_rows(docs), ["document"], "semi"
    )
    return unpack_rows(
        duplicates.join(pack_rows(docs), ["document"], "anti").unionByName(
            repeated.dropDuplicates(["document"])
        )
    )
