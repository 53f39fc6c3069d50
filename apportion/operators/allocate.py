"""Model 1: share each province's target among its districts by unmet need.

A unit (district) is *held* when its current result already meets its need
and keeps the result as target; the rest of the province's target (the
remainder) is shared among the *open* units in proportion to their gap
``need - result``. Nothing floors or caps the plain allocation, so targets
may be negative, below the result or above the need.

Per-province quantities (held total, gap denominator, capped need) are
computed with ``groupBy(province)`` and joined back rather than with a
window over the province: the aggregate is partial on the map side and the
per-province table has one row per province, so a province holding a third
of all units costs the same as any other. The joins back are planned by
adaptive execution (broadcast when the measured per-province table is
small, sort-merge with skew splitting otherwise).

Frames use ``province, district`` as parent and unit keys. Extra
``scenario`` key columns (for example a target scale factor) are carried
through every group and join, so several variants run in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions import count_where, ratio, sum0
from apportion.operators.prefix import exclusive_prefix_sums
from apportion.session import checkpoint_root

HELD, OPEN, CAPPED = "held", "open", "capped"

TARGET_COLUMNS = (
    "province", "district", "need", "result", "previous_target", "target", "coverage", "status",
)


def unit_results(district_results: DataFrame) -> DataFrame:
    """Current result per district name, summed over its phases."""
    return district_results.groupBy("district").agg(sum0("value").alias("result"))


def hold_saturated(unit_need: DataFrame, district_results: DataFrame, previous: DataFrame) -> DataFrame:
    """Units and their status: held (result >= need) keep their result, the rest are open.

    A unit is a (province, district) with known need, a result for its
    district name and a previous-target row. Results match by district name
    only, so a name used in two provinces gets the same result in both.
    """
    units = (
        unit_need.filter(F.col("need").isNotNull())
        .join(unit_results(district_results), "district")
        .join(previous.select("province", "district", "previous_target"), ["province", "district"])
    )
    held = F.col("result") >= F.col("need")
    return units.select(
        "province",
        "district",
        "need",
        "result",
        "previous_target",
        F.when(held, F.lit(HELD)).otherwise(F.lit(OPEN)).alias("status"),
        F.when(held, F.col("result")).alias("held_target"),
    )


def _is(status: str):
    return F.col("status") == F.lit(status)


def _gap() -> F.Column:
    return F.col("need") - F.col("result")


def unit_stats(units: DataFrame, scenario: Sequence[str] = ()) -> DataFrame:
    """Per province: held total, open-gap denominator and unit counts."""
    return units.groupBy("province", *scenario).agg(
        sum0(F.when(_is(HELD), F.col("result"))).alias("allocated"),
        F.sum(F.when(_is(OPEN), _gap())).alias("denominator"),
        count_where(_is(HELD)).alias("n_held"),
        count_where(_is(OPEN)).alias("n_open"),
    )


def parent_remainder(units: DataFrame, parents: DataFrame, target_col: str = "target1") -> DataFrame:
    """Per province target row: target, amount held, remainder left to share, unit counts."""
    stats = unit_stats(units)
    p = parents.select("province", F.col(target_col).alias("target"))
    j = p.join(stats, "province", "left")
    allocated = F.coalesce(F.col("allocated"), F.lit(0.0))
    return j.select(
        "province",
        "target",
        allocated.alias("allocated"),
        (F.col("target") - allocated).alias("remainder"),
        F.coalesce(F.col("n_held"), F.lit(0)).cast("bigint").alias("n_held"),
        F.coalesce(F.col("n_open"), F.lit(0)).cast("bigint").alias("n_open"),
    )


def gap_weights(units: DataFrame) -> DataFrame:
    """Each open unit's share of its province's total gap."""
    opened = units.filter(_is(OPEN))
    den = opened.groupBy("province").agg(F.sum(_gap()).alias("denominator"))
    return opened.join(den, "province").select(
        "province",
        "district",
        _gap().alias("gap"),
        "denominator",
        ratio(_gap(), "denominator").alias("weight"),
    )


def _gap_frame(units: DataFrame, parents: DataFrame, target_col: str, scenario: Sequence[str]) -> DataFrame:
    """Units with their province's target ``_T``, held total and gap denominator."""
    keys = ["province", *scenario]
    p = parents.select(*keys, F.col(target_col).alias("_T"), F.lit(True).alias("_has_parent"))
    return units.join(unit_stats(units, scenario), keys, "left").join(p, keys, "left")


def _finish(frame: DataFrame, target, status, scenario: Sequence[str]) -> DataFrame:
    kept = frame.filter(_is(HELD) | F.col("_has_parent").isNotNull())
    kept = kept.withColumn("target", target).withColumn("status", status)
    return kept.select(
        *scenario,
        "province",
        "district",
        "need",
        "result",
        "previous_target",
        "target",
        ratio("target", "need").alias("coverage"),
        "status",
    )


def allocate_by_gap(
    units: DataFrame, parents: DataFrame, target_col: str = "target1", scenario: Sequence[str] = ()
) -> DataFrame:
    """Held units keep their result; open units share ``T - held`` by gap weight.

    Open units of a province with no target row drop out; held ones stay.
    A null target gives null open targets. Open targets of a province add
    up to its remainder.
    """
    f = _gap_frame(units, parents, target_col, scenario)
    remainder = F.col("_T") - F.col("allocated")
    weight = ratio(_gap(), "denominator")
    target = F.when(_is(HELD), F.col("result")).otherwise(weight * remainder)
    return _finish(f, target, F.col("status"), scenario)


def allocate_capped(
    units: DataFrame, parents: DataFrame, target_col: str = "target1", scenario: Sequence[str] = ()
) -> DataFrame:
    """One capping pass over ``allocate_by_gap``.

    Open units whose first share covers their need are capped at their need;
    the remainder (less held results and capped needs) is shared once more
    among the other open units, who may then exceed their own need.
    """
    keys = ["province", *scenario]
    f = _gap_frame(units, parents, target_col, scenario)
    first = ratio(_gap(), "denominator") * (F.col("_T") - F.col("allocated"))
    capped = _is(OPEN) & (ratio(first, "need") >= 1.0)
    f = f.withColumn("_capped", F.coalesce(capped, F.lit(False)))
    second = f.groupBy(*keys).agg(
        sum0(F.when(F.col("_capped"), F.col("need"))).alias("_capped_need"),
        F.sum(F.when(_is(OPEN) & ~F.col("_capped"), _gap())).alias("_den2"),
    )
    f = f.join(second, keys, "left")
    remainder2 = F.col("_T") - F.col("allocated") - F.col("_capped_need")
    target = (
        F.when(_is(HELD), F.col("result"))
        .when(F.col("_capped"), F.col("need"))
        .otherwise(ratio(_gap(), "_den2") * remainder2)
    )
    status = F.when(F.col("_capped"), F.lit(CAPPED)).otherwise(F.col("status"))
    return _finish(f, target, status, scenario)


def allocate_capped_iterative(
    units: DataFrame,
    parents: DataFrame,
    target_col: str = "target1",
    slices: int | None = None,
) -> DataFrame:
    """Cap at need repeatedly until a pass caps nobody, without a driver-side loop.

    A pass caps every uncapped open unit with ``r * g / G >= need``, i.e.
    ``need / gap <= r / G`` where ``r`` is the remainder left after held and
    capped units and ``G`` the gap of the uncapped ones. So units are capped
    in ascending order of ``q = need / gap``, and capping a unit whose ``q``
    is at most ``r / G`` raises ``r / G``. The passes therefore end at the
    first unit, in that order, that fails the test against all units before
    it. This walks the units once with running sums of need and gap (see
    ``exclusive_prefix_sums``), which equals the pass-by-pass result.
    """
    # The unit frame feeds the ordering, the join back and the final shares; a
    # reliable checkpoint computes it (and the feed roll-up behind it) once.
    checkpoint_root(units.sparkSession)
    f = _gap_frame(units, parents, target_col, ()).checkpoint(eager=True)
    opened = f.filter(_is(OPEN) & F.col("_has_parent").isNotNull()).withColumn(
        "_q", F.col("need") / _gap()
    ).withColumn("_g", _gap())
    walked = exclusive_prefix_sums(opened, ["province"], ["_q", "district"], ["need", "_g"], slices)
    r = F.col("_T") - F.col("allocated") - F.col("cum_need")
    g_left = F.col("denominator") - F.col("cum__g")
    passes = (r * ratio("_g", g_left)) >= F.col("need")
    walked = walked.withColumn("_passes", F.coalesce(passes, F.lit(False)))
    first_fail = walked.filter(~F.col("_passes")).groupBy("province").agg(
        F.min(F.struct("_q", "district")).alias("_stop")
    )
    marked = walked.join(first_fail, "province", "left").withColumn(
        "_capped",
        F.col("_stop").isNull() | (F.struct("_q", "district") < F.col("_stop")),
    ).select("province", "district", "_capped")
    f = f.join(marked, ["province", "district"], "left").withColumn(
        "_capped", F.coalesce(F.col("_capped"), F.lit(False))
    )
    final = f.groupBy("province").agg(
        sum0(F.when(F.col("_capped"), F.col("need"))).alias("_capped_need"),
        F.sum(F.when(_is(OPEN) & ~F.col("_capped"), _gap())).alias("_den2"),
    )
    f = f.join(final, "province", "left")
    remainder = F.col("_T") - F.col("allocated") - F.col("_capped_need")
    target = (
        F.when(_is(HELD), F.col("result"))
        .when(F.col("_capped"), F.col("need"))
        .otherwise(ratio(_gap(), "_den2") * remainder)
    )
    status = F.when(F.col("_capped"), F.lit(CAPPED)).otherwise(F.col("status"))
    return _finish(f, target, status, ())


def as_previous(targets: DataFrame) -> DataFrame:
    """Unit targets of one period as the previous targets of the next."""
    return targets.select("province", "district", F.col("target").alias("previous_target"))


def scale_targets(parents: DataFrame, factors: Sequence[float], target_col: str = "target1") -> DataFrame:
    """Province targets multiplied by each factor, keyed by ``factor``."""
    arr = F.array(*[F.lit(float(x)) for x in factors])
    return parents.select("province", F.explode(arr).alias("factor"), target_col).withColumn(
        target_col, F.col(target_col) * F.col("factor")
    )


def with_factors(units: DataFrame, factors: Sequence[float]) -> DataFrame:
    """Units repeated once per scenario factor (a fixed, small fan-out)."""
    arr = F.array(*[F.lit(float(x)) for x in factors])
    return units.withColumn("factor", F.explode(arr))
