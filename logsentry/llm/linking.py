"""From buckets of candidates to exactly verified links, without listing a bucket's pairs.

`members` holds `(bucket, node, role)`. Two nodes are candidates if a bucket has them in opposite
roles: 1 and -1, or both 0. `items` holds `(node, size, item)`, where an item stands for a set of
about that size.

Every node is first compared with one central pivot. Nodes that link to the same pivot are connected
already, so a group of near copies costs one comparison per member, however large it is. All other
candidates are compared in tiles of bounded size, so no link between two groups is lost. Two sets
differ exactly where their differences from a pivot do, so those suffice in a pivot's own tiles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    ceil,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from logsentry.operators.graphs import connected_components
from logsentry.sources.scratch import stage, staged

# How a node stands to its pivot.
_IS_PIVOT, _LINKED, _UNLINKED = 0, 1, 2
# A tile's side holds fewer nodes where their items are larger than this.
_DEFAULT_ITEM_SIZE = 2048


def as_fraction(threshold: float) -> Fraction:
    """The decimal threshold, exactly."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def meets_jaccard_threshold(distance, sizes, threshold: Fraction):
    """Whether two sets that differ in so many elements, with that sum of sizes, are similar.

    This equals a Jaccard similarity at or above the threshold. It takes columns or arrays.
    """
    above = threshold.numerator
    below = threshold.denominator
    return distance * (below + above) <= sizes * (below - above)


def with_symmetric_difference(pairs: DataFrame) -> DataFrame:
    """Add `size`, `pivot_size` and the `elements` that only `item` or only `pivot_item` has."""
    own, theirs = col("item"), col("pivot_item")
    difference = concat(array_except(own, theirs), array_except(theirs, own))
    sizes = {"size": size(own).cast("long"), "pivot_size": size(theirs)}
    return pairs.withColumns({**sizes, "elements": difference})


@dataclass(frozen=True)
class CandidateVerifier:
    """Verifies candidates among staged `items`.

    Items that are not arrays of distinct elements need `as_set`, which turns the named column of
    them into such arrays, and `contrast`, which does for them what `contrast_sets` does. A tile's
    side holds about `tile_nodes` nodes at most.
    """

    items: DataFrame
    threshold: Fraction
    tile_nodes: int
    as_set: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows
    contrast: Callable[[DataFrame], DataFrame] = with_symmetric_difference

    def components(
        self,
        members: DataFrame,
        verify_tiles: Callable[[DataFrame, Fraction], DataFrame],
    ) -> DataFrame:
        """`(node, component)` for the nodes that have a link.

        `verify_tiles` gets rows as `tiles` returns them, and gives `(node, neighbour)` links that
        connect whatever the links between each tile's left and right nodes connect.
        """
        members = _deduplicate_buckets(members)
        sides = self._sides(members)
        linked = sides.filter(col("standing") == _LINKED)
        to_pivots = linked.select("node", col("pivot").alias("neighbour"))
        in_tiles = verify_tiles(self._tiles(members, sides), self.threshold)
        return connected_components(to_pivots.unionByName(in_tiles))

    def tiles(self, members: DataFrame) -> DataFrame:
        """`(tile, is_left, is_right, node, size, elements, right_pivot)` for all candidates.

        Each two candidates face each other in one tile, where their `elements` differ as much as
        their sets do. In some tiles, all nodes are on both sides. If all on the right link to one
        pivot, that is the tile's `right_pivot`.
        """
        members = _deduplicate_buckets(members)
        sides = self._compare_with_pivots(members).withColumn(
            "standing", lit(_UNLINKED)
        )
        return self._tiles(members, sides)

    def _sides(self, members: DataFrame) -> DataFrame:
        """Crowds that miss their pivot try another, for as long as that settles many of them."""
        sides = self._compare_with_pivots(members)
        while True:
            missed = sides.filter(col("standing") == _UNLINKED)
            crowds = (
                missed.groupBy("pivot")
                .count()
                .filter(col("count") > 32 * self.tile_nodes)
            )
            if crowds.isEmpty():
                return sides
            crowded = stage(
                missed.join(stage(crowds), "pivot", "left_semi").select("node")
            )
            retried = self._compare_with_pivots(
                _deduplicate_buckets(members.join(crowded, "node"))
            )
            if retried.filter(col("standing") == _LINKED).count() <= self.tile_nodes:
                return sides
            sides = stage(sides.join(crowded, "node", "left_anti").unionByName(retried))

    @staged
    def _compare_with_pivots(self, members: DataFrame) -> DataFrame:
        """`(node, pivot, standing, size, elements)`, where `elements` is how the two differ."""
        pivots = _select_pivots(members)
        is_pivot = col("node") == col("pivot")
        pivot_items = self.items.select("node", "item").toDF("pivot", "pivot_item")
        pairs = (
            pivots.filter(~is_pivot).join(self.items, "node").join(pivot_items, "pivot")
        )
        pairs = self.contrast(pairs)
        distance = size("elements").cast("long")
        is_link = meets_jaccard_threshold(
            distance, col("size") + col("pivot_size"), self.threshold
        )
        standing = when(is_link, _LINKED).otherwise(_UNLINKED).alias("standing")
        central = pivots.filter(is_pivot).join(self.items, "node")
        return pairs.select("node", "pivot", standing, "size", "elements").union(
            central.select("node", "pivot", lit(_IS_PIVOT), "size", array())
        )

    def _tiles(self, members: DataFrame, sides: DataFrame) -> DataFrame:
        seats = _assign_tiles(
            _find_pending_comparisons(members, sides.drop("elements")), self.tile_nodes
        )
        columns = ["tile", "is_left", "is_right", "right_pivot", "node"]
        near = seats.filter("shares_pivot").join(sides, "node")
        far = self.as_set(
            seats.filter("NOT shares_pivot").join(self.items, "node"), "item"
        )
        return near.select(*columns, "size", "elements").union(
            far.select(*columns, size("item"), "item")
        )


@staged
def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """One of all buckets with the same members, with each member's number of `partners`."""
    role = col("role")
    buckets = stage(
        members.groupBy("bucket")
        .agg(bit_xor(xxhash64("node", role)), count_if(role >= 0), count_if(role <= 0))
        .toDF("bucket", "digest", "n_asking", "n_listed")
        .groupBy("digest", "n_asking", "n_listed")
        .agg(F.min("bucket").alias("bucket"))
    )
    partners = (
        when(role < 0, col("n_asking")).otherwise(col("n_listed")).alias("partners")
    )
    return members.join(buckets, "bucket").select("bucket", "node", "role", partners)


@staged
def _select_pivots(members: DataFrame) -> DataFrame:
    """A bucket's best-connected node leads it. A node follows the leader of most of its partners.

    So a crowded bucket's members nearly all share one pivot.
    """
    reach = members.groupBy("node").agg(
        F.sum("partners").alias("reach"), collect_set("bucket").alias("buckets")
    )
    leaders = stage(
        reach.select(explode("buckets").alias("bucket"), "reach", "node")
        .groupBy("bucket")
        .agg(F.max(struct("reach", "node"))["node"].alias("leader"))
    )
    votes = (
        members.join(leaders, "bucket").repartition("node").groupBy("node", "leader")
    )
    votes = votes.agg(F.sum("partners").alias("weight"))
    return votes.groupBy("node").agg(
        F.max(struct("weight", "leader"))["leader"].alias("pivot")
    )


@staged
def _assign_tiles(meetings: DataFrame, tile_nodes: int) -> DataFrame:
    """Slice the nodes that two sides bring to their meeting, and make a tile of each two slices."""
    side, other = col("side"), col("other")
    meetings = meetings.withColumn("meeting", _hash_unordered_pair(side, other))
    load = greatest("size", lit(_DEFAULT_ITEM_SIZE))
    counts = [
        ceil(F.sum(when(is_among, load)) / (_DEFAULT_ITEM_SIZE * tile_nodes)).alias(
            name
        )
        for name, is_among in {"lower": side <= other, "higher": side >= other}.items()
    ]

    def slices(of_lower: Column) -> Column:
        return when(of_lower, col("lower")).otherwise(col("higher"))

    own = array(side, pmod(xxhash64("node"), slices(side < other)))
    facing = array(other, "other_slice")
    return (
        meetings.join(stage(meetings.groupBy("meeting").agg(*counts)), "meeting")
        .withColumn("other_slice", explode(sequence(lit(0), slices(other < side) - 1)))
        .select(
            _hash_unordered_pair(own, facing).alias("tile"),
            (own >= facing).alias("is_left"),
            (own <= facing).alias("is_right"),
            "node",
            "shares_pivot",
            "right_pivot",
        )
    )


def _hash_unordered_pair(one: Column, other: Column) -> Column:
    return xxhash64(least(one, other), greatest(one, other))


@staged
def _find_pending_comparisons(members: DataFrame, sides: DataFrame) -> DataFrame:
    """For each node, the sides on which it has a candidate that it has yet to be compared with.

    A side is the nodes with the same pivot and standing.
    """
    placed = stage(members.join(sides, "node"))
    present = stage(
        placed.groupBy("bucket", -col("role"), "pivot", "standing")
        .agg(F.min("node"), F.max("node"))
        .toDF(
            "bucket", "role", "other_pivot", "other_standing", "first_node", "last_node"
        )
    )
    shares_pivot = col("pivot") == col("other_pivot")
    is_open = ~shares_pivot | (
        col("standing") + col("other_standing") >= _LINKED + _UNLINKED
    )
    has_company = (col("first_node") != col("node")) | (col("last_node") != col("node"))

    def describe(pivot: str, standing: str) -> tuple[Column, Column]:
        """A side's number, which puts unlinked sides on the left, and the pivot that unites it."""
        number = col(standing) * (1 << 61) + shiftrightunsigned(xxhash64(pivot), 3)
        return number, when(col(standing) == _LINKED, col(pivot))

    side, own_pivot = describe("pivot", "standing")
    other, other_pivot = describe("other_pivot", "other_standing")
    return (
        placed.join(present, ["bucket", "role"])
        .filter(is_open & has_company)
        .select(
            "node",
            "size",
            shares_pivot.alias("shares_pivot"),
            side.alias("side"),
            other.alias("other"),
            when(side < other, own_pivot).otherwise(other_pivot).alias("right_pivot"),
        )
        .distinct()
    )
