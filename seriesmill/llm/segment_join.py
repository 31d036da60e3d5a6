"""Candidate generation for an edit-distance join by segment partitioning (Pass-Join; Li, Deng, Wang and Feng, 2011).

A string is split into `max_edits + 1` segments, so `max_edits` edits leave at least one unchanged. Each string
is indexed by its segments, and probes with the few substrings that could be a segment of an equal-length or
slightly shorter string. The bucket key is the string length, segment index and segment text.

Boilerplate creates heavily skewed buckets, which are not joined directly. The edits of a true match lie
outside its unchanged segment, so the text common to a bucket is stripped and the remainder is partitioned
again until the buckets are small.

Variants of one string share most segments, but few are within `max_edits` of each other. Pairs of entries with
a `sketch` are therefore pruned by its edit-distance lower bound. This filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    left,
    lit,
    posexplode,
    reverse,
    substr,
    substring,
    when,
    xxhash64,
)

from seriesmill.llm.edit_distance import common_affix_length
from seriesmill.llm.frames import checkpoint
from seriesmill.llm.parity_sketch import may_be_within_edit_distance


@dataclass(frozen=True)
class SegmentJoin:
    """Pass-Join that treats buckets with over `crowd` indexed strings as skewed. This affects execution, not the result."""

    max_edits: int
    crowd: int

    @property
    def probes(self) -> list[tuple[int, int, int]]:
        """Return each probe as (length difference to the indexed string, segment index, position shift).

        At least one unchanged segment has no more edits on either side than it has segments on that side.
        """
        return [
            (length_diff, segment, shift)
            for length_diff in range(self.max_edits + 1)
            for segment in range(self.max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= self.max_edits - segment
        ]

    def _probe(self, probe_index: Column) -> list[Column]:
        return [get(lit(list(values)), probe_index) for values in zip(*self.probes)]

    def _span(self, length: Column, probe_index: Column) -> tuple[Column, Column]:
        """Return the offset and size of a probe's substring. Segments are equal in size, but the last takes the remainder."""
        length_diff, segment, shift = self._probe(probe_index)
        size = ((length - length_diff) / (self.max_edits + 1)).cast("int")
        last_size = length - length_diff - self.max_edits * size
        return segment * size + shift, when(segment < self.max_edits, size).otherwise(
            last_size
        )

    def _bucket(self, text: Column, length: Column, probe_index: Column) -> Column:
        length_diff, segment, _ = self._probe(probe_index)
        offset, size = self._span(length, probe_index)
        return xxhash64(
            length - length_diff, segment, substring(text, offset + 1, size)
        )

    def buckets(self, text: Column, length: Column) -> Column:
        """Return the bucket key for each probe. The string must be longer than twice `max_edits`."""
        return array(
            *(
                self._bucket(text, length, lit(probe_index))
                for probe_index in range(len(self.probes))
            )
        )

    def entries(self, strings: DataFrame) -> DataFrame:
        """Explode `buckets` into one row per `id` and probe, flagging the string's own segments as `indexed`."""
        length_diff, _, shift = self._probe(col("probe"))
        probes = strings.select("id", posexplode("buckets").alias("probe", "bucket"))
        return probes.withColumn("indexed", (length_diff == 0) & (shift == 0))

    @staticmethod
    def in_company(entries: DataFrame) -> DataFrame:
        """Keep entries that would join with another string, using per-bucket counts to avoid generating pairs."""
        buckets = entries.filter("indexed").groupBy("bucket")
        bucket_stats = buckets.agg(
            count("*").alias("n_indexed"),
            F.min("id").alias("host"),
            F.min("probe").alias("segment"),
        )
        matched = entries.join(checkpoint(bucket_stats).hint("shuffle_hash"), "bucket")
        matched = checkpoint(
            matched.filter((col("n_indexed") > 1) | (col("id") != col("host")))
        )
        index_columns = {
            "id": col("host"),
            "probe": col("segment"),
            "indexed": lit(True),
        }
        matched_singletons = (
            matched.filter("n_indexed = 1")
            .withColumns(index_columns)
            .select(*entries.columns)
            .distinct()
        )
        return matched.select(*entries.columns).union(matched_singletons)

    def _pairs(self, index: DataFrame, probes: DataFrame) -> DataFrame:
        indexed = index.withColumnsRenamed(
            {name: f"other_{name}" for name in index.columns if name != "bucket"}
        )
        candidates = probes.join(indexed.hint("shuffle_hash"), "bucket").filter(
            col("id") != col("other_id")
        )
        if "sketch" in index.columns:
            candidates = candidates.filter(
                may_be_within_edit_distance(
                    col("sketch"), col("other_sketch"), self.max_edits
                )
            )
        return candidates.select(
            least("id", "other_id").alias("a"), greatest("id", "other_id").alias("b")
        )

    def pair_small_buckets(
        self, entries: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return candidate id pairs (`a`, `b`) from small buckets, and the entries of skewed buckets, if any."""
        index = entries.filter("indexed")
        skewed_buckets = checkpoint(
            index.groupBy("bucket")
            .count()
            .filter(col("count") > self.crowd)
            .select("bucket")
        )
        if skewed_buckets.isEmpty():
            return self._pairs(index, entries), None
        small_bucket_index = index.join(skewed_buckets, "bucket", "left_anti")
        return self._pairs(small_bucket_index, entries), entries.join(
            skewed_buckets, "bucket", "left_semi"
        )

    def pair_crowded_buckets(self, entries: DataFrame | None) -> Iterator[DataFrame]:
        """Yield pairs that connect all strings within `max_edits` in skewed buckets. Entries must include `text`.

        Each iteration shortens the texts by a fixed fraction, so the iteration count is logarithmic in text length.
        """
        while entries is not None:
            remainders = self._without_shared_text(entries)
            is_splittable = F.length("text") - col("surplus") > self.max_edits
            yield self._pair_remnants(remainders.filter(~is_splittable))
            pairs, entries = self.pair_small_buckets(
                self._partition_again(remainders.filter(is_splittable))
            )
            yield pairs

    def _without_shared_text(self, entries: DataFrame) -> DataFrame:
        """Remove the bucket's segment, then strip the prefix and suffix common to all strings in the bucket."""
        text = col("text")
        offset, size = self._span(F.length(text), col("probe"))
        remainder = concat(left(text, offset), substr(text, offset + size + 1))
        remainders = entries.withColumns(
            {"text": remainder, "surplus": self._probe(col("probe"))[0]}
        )
        bucket_bounds = remainders.groupBy("bucket").agg(
            array(F.min(text), F.max(text)).alias("forward"),
            array(F.min(reverse(text)), F.max(reverse(text))).alias("backward"),
            F.min(F.length(text)).alias("length"),
        )

        def common_prefix_length(name: str, limit: Column) -> Column:
            return common_affix_length(col(name)[0], col(name)[1], left, limit)

        prefix_length = col("head")
        suffix_length = col("tail")
        affixes = bucket_bounds.withColumn(
            "head", common_prefix_length("forward", col("length"))
        )
        affixes = checkpoint(
            affixes.select(
                "bucket",
                prefix_length,
                common_prefix_length("backward", col("length") - prefix_length).alias(
                    "tail"
                ),
            )
        )
        stripped_text = substring(
            text, prefix_length + 1, F.length(text) - prefix_length - suffix_length
        )
        return checkpoint(
            remainders.join(affixes, "bucket")
            .withColumn("text", stripped_text)
            .drop("probe", "head", "tail")
        )

    def _partition_again(self, remainders: DataFrame) -> DataFrame:
        length_diff, _, shift = self._probe(col("probe"))
        probes = remainders.withColumn(
            "probe", explode(lit(list(range(len(self.probes)))))
        )
        bucket = xxhash64(
            "bucket", self._bucket(col("text"), F.length("text"), col("probe"))
        )
        sub_bucket_columns = {
            "bucket": bucket,
            "indexed": col("indexed") & (shift == 0),
        }
        return (
            probes.filter(col("surplus") == length_diff)
            .withColumns(sub_bucket_columns)
            .drop("surplus")
        )

    def _pair_remnants(self, remainders: DataFrame) -> DataFrame:
        """Connect equal-length strings with at most `max_edits` characters left in a star graph, since they all match.

        Longer strings are joined with every indexed string, whose count is bounded by the alphabet at this point.
        """
        index = remainders.filter("indexed")
        star_edges = self._pairs(
            index.groupBy("bucket").agg(F.min("id").alias("id")),
            remainders.filter("surplus = 0"),
        )
        return star_edges.unionByName(
            self._pairs(index, remainders.filter("surplus > 0"))
        )
