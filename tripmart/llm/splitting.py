"""Split exact quotas across shards as a uniform random shuffle would, without moving any blocks.

If all blocks were shuffled and split in two, the per-source counts in the first part would follow a
multivariate hypergeometric distribution. Sampling those counts and recursively bisecting each part
gives the counts for every shard in a tree of logarithmic depth (Sanders et al., 2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import integer_divide

LEVELS_PER_SHUFFLE = 5
# Tail cutoff: counts further from the mean have negligible probability at double precision.
_DEVIATIONS, _MARGIN = 9, 30


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Allocate each ``source``'s ``quota`` of draws to shards whose totals differ by at most one.

    Returns one row per ``shard`` and ``source`` with a non-empty allocation: ``draws`` consecutive
    draws starting at ``first_draw``. Each tree node holds one entry per source.
    """
    allocation = F.struct(
        "source",
        F.lit(0).cast("long").alias("first_draw"),
        F.col("quota").alias("draws"),
    )
    nodes = quotas.filter(F.col("quota") > 0).agg(
        F.lit(0).alias("shard"),
        F.lit(num_shards).alias("width"),
        F.sort_array(F.collect_list(allocation)).alias("holdings"),
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _bisect_shard_ranges(nodes, seed)
        if level % LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(1 << level, "shard")
    return nodes.select("shard", F.inline("holdings"))


def hypergeometric(
    successes: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of ``successes`` items appear in ``draws`` draws from ``total`` items.

    Deterministic for a given ``key``. Applies the Gumbel-max trick in one pass over the possible
    counts, which needs neither factorials nor a normalizing constant.
    """
    mean = F.coalesce(F.try_divide(successes, total), F.lit(0.0)) * draws
    radius = _DEVIATIONS * F.sqrt(mean) + _MARGIN
    min_count = F.greatest(
        F.lit(0), draws - (total - successes), F.floor(mean - radius)
    )
    max_count = F.least(successes, draws, F.ceil(mean + radius))

    def update_best(state: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, count), 12) + 0.5) / 2.0**52
        candidate = _score_struct(state["log_weight"] - F.log(-F.log(uniform)), count)
        pmf_ratio = (successes - count) / (count + 1) * (draws - count)
        pmf_ratio /= total - successes - draws + count + 1
        return _search(
            state["log_weight"] + F.log(pmf_ratio), F.greatest(state["best"], candidate)
        )

    initial_state = _search(F.lit(0.0), _score_struct(F.lit(float("-inf")), min_count))
    return F.aggregate(F.sequence(min_count, max_count), initial_state, update_best)[
        "best"
    ]["count"]


def _score_struct(score: Column, count: Column) -> Column:
    return F.struct(score.alias("score"), count.alias("count"))


def _search(log_weight: Column, best: Column) -> Column:
    return F.struct(log_weight.alias("log_weight"), best.alias("best"))


def _urn_state(total: Column, remaining_draws: Column, counts: Column) -> Column:
    return F.struct(
        total.alias("total"), remaining_draws.alias("wanted"), counts.alias("counts")
    )


def _bisect_shard_ranges(nodes: DataFrame, seed: int) -> DataFrame:
    shard = F.col("shard")
    width = F.col("width")
    allocations = F.col("holdings")
    left_width = integer_divide(width, 2).cast("int")
    total = F.aggregate(
        allocations, F.lit(0).cast("long"), lambda acc, x: acc + x["draws"]
    )

    def sample_source_count(state: Column, allocation: Column) -> Column:
        key = F.xxhash64(F.lit(seed), shard, width, F.size(state["counts"]))
        count = hypergeometric(
            allocation["draws"], state["total"], state["wanted"], key
        )
        # Bind the sample through a one-element array so it is not evaluated twice.
        return F.transform(
            F.array(count),
            lambda sampled: _urn_state(
                state["total"] - allocation["draws"],
                state["wanted"] - sampled,
                F.array_append(state["counts"], sampled),
            ),
        )[0]

    def build_child(first_shard: Column, num_shards: Column, allocate) -> Column:
        child_allocations = F.filter(
            F.zip_with(allocations, "counts", allocate), lambda x: x["draws"] > 0
        )
        return F.struct(
            first_shard.alias("shard"),
            num_shards.alias("width"),
            child_allocations.alias("holdings"),
        )

    def allocate_remainder(allocation: Column, count: Column) -> Column:
        shifted = allocation.withField("first_draw", allocation["first_draw"] + count)
        return shifted.withField("draws", allocation["draws"] - count)

    initial_state = _urn_state(
        total, integer_divide(total * left_width, width), F.array().cast("array<long>")
    )
    left = build_child(
        shard,
        left_width,
        lambda allocation, count: allocation.withField("draws", count),
    )
    right = build_child(shard + left_width, width - left_width, allocate_remainder)
    return (
        nodes.withColumn(
            "counts",
            F.aggregate(allocations, initial_state, sample_source_count)["counts"],
        )
        .select(F.inline(F.array(left, right)))
        .filter(width > 0)
    )
