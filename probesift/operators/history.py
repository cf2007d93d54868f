"""The model report history: one row per fitted model of earlier selection runs.

Reports are keyed by ``(run_id, report_kind, model_index)``; reruns and restarts
can write a key more than once, so every reading starts from the *current*
rows, the latest ``written_at`` per key.  Elimination rounds are the current
``variable_reduction`` rows, ``round = model_index``.  Per-model decisions
(below-probe variables, removal policies) are array expressions evaluated row
by row; per-run replays partition by ``run_id`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probesift.functions import varimp as V
from probesift.functions.names import feature_of, level_of
from probesift.settings import PROBE

KEY = ["run_id", "report_kind", "model_index"]
REPORT_COLUMNS = [
    "run_id", "project", "report_kind", "model_index", "written_at", "auc_train", "auc_valid",
    "prauc_train", "prauc_valid", "deleted_col", "varimp", "newvar_used", "number_vars_used",
    "vars_used", "vars_removed", "number_vars_removed",
]
DEFAULT_LIMIT = 0.85


def current_reports(reports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per key: the one with the latest ``written_at`` (exact repeats collapse).

    ``max`` over a struct led by ``written_at`` is a partial aggregate, so hot
    keys are combined map-side before the shuffle.  With ``columns`` only those
    columns ride along, so the scan reads nothing else.
    """
    keep = reports.columns if columns is None else [c for c in reports.columns if c in set(columns)]
    rest = [c for c in keep if c not in KEY and c != "written_at"]
    latest = reports.groupBy(*KEY).agg(F.max(F.struct("written_at", *rest)).alias("_r"))
    return latest.select(*KEY, "_r.written_at", *[F.col(f"_r.{c}").alias(c) for c in rest]).select(
        *[c for c in reports.columns if c in KEY or c == "written_at" or c in rest])


#: Columns the elimination-round readers use.
ROUND_COLUMNS = ["auc_train", "auc_valid", "number_vars_used", "varimp", "vars_removed"]


def conflicting_keys(reports: DataFrame) -> DataFrame:
    """Keys holding two different rows with the same ``written_at``."""
    return (reports.dropDuplicates().groupBy(*KEY, "written_at").count()
            .where("count > 1").select(*KEY, "written_at"))


def rounds(reports: DataFrame) -> DataFrame:
    """Current elimination rounds with ``round`` and the ordered importance list."""
    cur = current_reports(reports, ROUND_COLUMNS).where(F.col("report_kind") == "variable_reduction")
    return cur.withColumn("round", F.col("model_index")).withColumn("_ordered", V.ordered(F.col("varimp")))


def _with_candidates(r: DataFrame) -> DataFrame:
    return r.withColumn("_candidates", V.any_level(F.col("_ordered")))


def below_probe(reports: DataFrame) -> DataFrame:
    """One row per run, round and variable ranked strictly after the probe."""
    r = rounds(reports)
    pos = V.probe_position(F.col("_ordered"))
    return (
        r.select("run_id", "round", F.posexplode(V.below_probe(F.col("_ordered"))).alias("_i", "_e"), pos.alias("_p"))
        .select("run_id", "round", F.col("_e.variable").alias("variable"),
                F.col("_e.relative_importance").alias("relative_importance"),
                (F.col("_p") + F.col("_i") + 1).cast("int").alias("rank"))
    )


def drop_any_level(reports: DataFrame) -> DataFrame:
    """Features with any below-probe level: one weak level removes the whole categorical."""
    r = rounds(reports)
    return r.select("run_id", "round", F.explode(V.any_level(F.col("_ordered"))).alias("feature"))


def drop_plain_only(reports: DataFrame) -> DataFrame:
    """Below-probe variables without a '.'; encoded levels never cause a removal."""
    r = rounds(reports)
    return r.select("run_id", "round", F.explode(V.plain_only(F.col("_ordered"))).alias("feature"))


def feature_level_gain(reports: DataFrame) -> DataFrame:
    """Summed importance and level count per model and feature, ranked within the model."""
    cur = current_reports(reports)
    g = cur.select(*KEY, F.explode(V.feature_gains(F.col("varimp"))).alias("_g")).select(
        *KEY, F.col("_g.feature").alias("feature"), F.col("_g.gain").alias("gain"),
        F.col("_g.levels").cast("int").alias("levels"))
    w = Window.partitionBy(*KEY).orderBy(F.col("gain").desc(), (F.col("feature") == PROBE).asc(),
                                         F.col("feature").asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def drop_summed(reports: DataFrame) -> DataFrame:
    """Features whose summed importance is strictly below the probe's; ties stay."""
    r = rounds(reports)
    g = r.select("run_id", "round", F.explode(V.feature_gains(F.col("varimp"))).alias("_g"))
    g = g.select("run_id", "round", F.col("_g.feature").alias("feature"), F.col("_g.gain").alias("gain"))
    w = Window.partitionBy("run_id", "round")
    g = g.withColumn("_pg", F.max(F.when(F.col("feature") == PROBE, F.col("gain"))).over(w))
    return g.where(F.col("_pg").isNotNull() & (F.col("gain") < F.col("_pg"))).select(
        "run_id", "round", "feature", "gain")


def drop_unused(reports: DataFrame, features: list[str]) -> DataFrame:
    """Active features of a round that no importance element names, plain or as a level."""
    r = rounds(reports)
    entries = F.array(*[F.lit(f) for f in features]) if features else F.array().cast("array<string>")
    active = F.array_except(entries, F.coalesce("vars_removed", F.array().cast("array<string>")))
    unused = F.filter(active, lambda f: ~F.exists(
        "varimp", lambda x: (x["variable"] == f) | x["variable"].startswith(F.concat(f, F.lit(".")))))
    return r.select("run_id", "round", F.explode(unused).alias("feature"))


def latest_round(reports: DataFrame) -> DataFrame:
    """Each run's highest logged round."""
    r = rounds(reports)
    last = r.groupBy("run_id").agg(F.max_by(
        F.struct("round", "auc_train", "auc_valid", "number_vars_used", "varimp"), "round").alias("_l"))
    return last.select("run_id", "_l.round", "_l.auc_train", "_l.auc_valid", "_l.number_vars_used", "_l.varimp")


def cumulative_removed(reports: DataFrame) -> DataFrame:
    """Per run and round, every feature removed by earlier rounds (any-level policy).

    Ordered by the round that first named each feature, then by name; nothing returns.
    """
    r = _with_candidates(rounds(reports)).withColumn("_sorted", F.sort_array("_candidates"))
    w = Window.partitionBy("run_id").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.collect_list("_sorted").over(w)
    return r.select(
        "run_id", "round",
        F.array_distinct(F.flatten(earlier)).alias("removed"),
    )


def _run_outcomes(reports: DataFrame, limit: float) -> DataFrame:
    """Per run: last round, its stop reason, fit count and the last passing round's removals."""
    r = _with_candidates(rounds(reports))
    has_probe = V.probe_position(F.col("_ordered")) > 0
    per = r.select("run_id", "round", "auc_train", "vars_removed", "_candidates", has_probe.alias("_probe"))
    agg = per.groupBy("run_id").agg(
        F.count("*").cast("int").alias("fits"),
        F.max_by(F.struct("round", "auc_train", "_probe", "_candidates", "vars_removed"), "round").alias("_last"),
        F.max_by(F.col("vars_removed"), F.when(F.col("auc_train") >= limit, F.col("round"))).alias("_pass_removed"),
        F.max_by(F.col("vars_removed"), F.when(F.col("round") == 0, F.lit(0))).alias("_r0_removed"),
    )
    stop = (
        F.when(~F.col("_last._probe"), "probe_unused")
        .when(F.col("_last.auc_train") < limit, "below_limit")
        .when(F.size("_last._candidates") == 0, "no_candidates")
        .otherwise("incomplete")
    )
    return agg.select(
        "run_id", "fits", F.col("_last.round").alias("last_round"), stop.alias("stop_reason"),
        F.coalesce("_pass_removed", "_r0_removed").alias("_final_removed"),
        F.col("_last.vars_removed").alias("_last_removed"),
        F.col("_last._candidates").alias("_last_candidates"),
    )


def _string_array(values: list[str]):
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def elimination_outcome(reports: DataFrame, features: list[str], limit: float = DEFAULT_LIMIT) -> DataFrame:
    """Replay each run's stopping rule: fits, stop reason and the selected features."""
    o = _run_outcomes(reports, limit)
    removed = F.coalesce("_final_removed", F.array().cast("array<string>"))
    return o.select("run_id", "fits", "last_round", "stop_reason",
                    F.sort_array(F.array_except(_string_array(features), removed)).alias("selected"))


def selection_changes(reports: DataFrame, features: list[str], limit: float = DEFAULT_LIMIT) -> DataFrame:
    """Compare each run's selection with that of its project's run before: features gained and lost, and quality.

    A run belongs to the project of its earliest current row (the smallest name if there are
    several).  Its validation AUC is that of the round which its selection comes from: the last
    that passes, or the first if none does.
    """
    first = (current_reports(reports, ["project"]).groupBy("run_id").agg(F.min(F.struct("written_at", "project")).alias("first"))
             .select("run_id", "first.project", F.col("first.written_at").alias("started_at")))
    passing = F.when(F.col("auc_train") >= limit, F.col("round"))
    auc = rounds(reports).groupBy("run_id").agg(
        F.when(F.max(passing).isNotNull(), F.max_by("auc_valid", passing)).otherwise(F.min_by("auc_valid", "round")).alias("auc_valid"))
    runs = elimination_outcome(reports, features, limit).select("run_id", "selected").join(auc, "run_id").join(first, "run_id")
    order = Window.partitionBy("project").orderBy("started_at", "run_id")
    before = F.lag(F.struct("run_id", "selected", "auc_valid")).over(order)
    return runs.withColumn("before", before).select(
        "run_id", "project", F.col("before.run_id").alias("previous_run_id"),
        F.sort_array(F.array_except("selected", "before.selected")).alias("gained"),
        F.sort_array(F.array_except("before.selected", "selected")).alias("lost"),
        "auc_valid", (F.col("auc_valid") - F.col("before.auc_valid")).alias("auc_valid_change"))


def elimination_resume(reports: DataFrame, features: list[str], limit: float = DEFAULT_LIMIT) -> DataFrame:
    """Where each unfinished run resumes: next round, the pending removals and the active features."""
    o = _run_outcomes(reports, limit).where(F.col("stop_reason") == "incomplete")
    last_removed = F.coalesce("_last_removed", F.array().cast("array<string>"))
    new = F.sort_array("_last_candidates")
    active = F.array_except(F.array_except(_string_array(features), last_removed), new)
    return o.select("run_id", (F.col("last_round") + 1).cast("int").alias("next_round"),
                    new.alias("new_removals"), F.sort_array(active).alias("active"))


def probe_rank_history(reports: DataFrame) -> DataFrame:
    """Where the probe ranks in every round: place, variables below it and its share."""
    r = rounds(reports)
    pos = V.probe_position(F.col("_ordered"))
    n = F.size("_ordered")
    probe = F.filter("varimp", lambda x: x["variable"] == F.lit(PROBE))
    share = F.try_divide(F.try_element_at(probe, F.lit(1))["relative_importance"], V.total(F.col("varimp")))
    return r.select(
        "run_id", "round", n.cast("int").alias("variables"),
        F.when(pos > 0, pos).cast("int").alias("probe_rank"),
        F.when(pos > 0, n - pos).otherwise(0).cast("int").alias("below"),
        F.when(pos > 0, share).alias("probe_share"),
    )


def feature_removal_frequency(reports: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: runs where it was active, runs that removed it, and the mean removal round.

    A candidate of round r counts as removed when the run has a round r + 1.
    """
    spark = reports.sparkSession
    r = _with_candidates(rounds(reports)).select("run_id", "round", "_candidates", "vars_removed")
    nxt = r.select("run_id", (F.col("round") - 1).alias("round")).distinct()
    removed = (r.join(nxt, ["run_id", "round"], "left_semi")
               .select("run_id", "round", F.explode("_candidates").alias("feature")))
    rem = removed.groupBy("feature").agg(
        F.countDistinct("run_id").alias("runs_removed"), F.avg("round").alias("mean_round"))
    r0 = r.where(F.col("round") == 0).select(
        "run_id", F.explode(F.array_except(_string_array(features),
                                           F.coalesce("vars_removed", F.array().cast("array<string>")))).alias("feature"))
    act = r0.groupBy("feature").agg(F.countDistinct("run_id").alias("runs_active"))
    entries = spark.createDataFrame([(f,) for f in features], "feature string")
    out = entries.join(act, "feature", "left").join(rem, "feature", "left")
    ra = F.coalesce("runs_active", F.lit(0)).cast("bigint")
    rr = F.coalesce("runs_removed", F.lit(0)).cast("bigint")
    return out.select("feature", ra.alias("runs_active"), rr.alias("runs_removed"),
                      F.when(ra > 0, rr / ra).alias("removal_rate"), "mean_round")


def removal_policy_comparison(reports: DataFrame) -> DataFrame:
    """For each run's last round, the features each removal policy would drop."""
    r = rounds(reports)
    last = r.groupBy("run_id").agg(F.max_by(F.struct("round", "_ordered", "varimp"), "round").alias("_l"))
    o = F.col("_l._ordered")
    return last.select(
        "run_id", F.col("_l.round").alias("round"),
        F.sort_array(V.any_level(o)).alias("any_level"),
        F.sort_array(V.plain_only(o)).alias("plain_only"),
        F.sort_array(V.summed(F.col("_l.varimp"))).alias("summed"),
    )


def importance_shares(reports: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Recomputed scaled and percentage importance per model variable, and whether stored values agree."""
    cur = current_reports(reports)
    m = cur.select(*KEY, "varimp", V.largest(F.col("varimp")).alias("_max"), V.total(F.col("varimp")).alias("_sum"))
    e = m.select(*KEY, "_max", "_sum", F.explode("varimp").alias("_e"))
    ri = F.col("_e.relative_importance")
    zero = F.col("_max") == 0
    scaled = F.when(~zero, F.try_divide(ri, F.col("_max")))
    share = F.try_divide(ri, F.col("_sum"))
    out = e.select(*KEY, F.col("_e.variable").alias("variable"), scaled.alias("scaled"), F.when(~zero, share).alias("share"),
                   F.col("_e.scaled_importance").alias("_ss"), F.col("_e.percentage").alias("_sp"))
    ok = ((F.abs(F.col("scaled") - F.col("_ss")) <= tolerance) & (F.abs(F.col("share") - F.col("_sp")) <= tolerance))
    return out.select(*KEY, "variable", "scaled", "share", F.coalesce(ok, F.lit(False)).alias("matches"))


def report_consistency_check(reports: DataFrame) -> DataFrame:
    """Every violation of the report rules by a current row, one row per row and check."""
    cur = current_reports(reports)
    ri = F.transform("varimp", lambda x: x["relative_importance"])
    pct = F.aggregate("varimp", F.lit(0.0), lambda a, x: a + F.coalesce(x["percentage"], F.lit(0.0)))
    kind = F.col("report_kind")
    checks = {
        "varimp_order": ~(ri.eqNullSafe(F.sort_array(ri, asc=False))),
        "percentage_sum": (F.size("varimp") > 0) & (F.abs(pct - 1.0) > 1e-6),
        "deleted_col": ~F.col("deleted_col").eqNullSafe(F.lit("")),
        "removed_count": (kind == "variable_reduction")
        & ~F.col("number_vars_removed").eqNullSafe(F.size("vars_removed")),
        "prefix": (kind == "one_to_one") & (
            ~F.col("model_index").eqNullSafe(F.col("number_vars_used"))
            | ~F.col("number_vars_used").eqNullSafe(F.size("vars_used"))
            | ~F.col("newvar_used").eqNullSafe(F.try_element_at("vars_used", F.lit(-1)))),
        "prefix1_varimp": (kind == "one_to_one") & (F.col("model_index") == 1) & (F.size("varimp") > 0),
    }
    flags = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks.items()])
    return cur.select(*KEY, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("check"))


def curve_best_prefix(reports: DataFrame) -> DataFrame:
    """Per logged forward curve, the shortest prefix reaching its best validation AUC."""
    cur = current_reports(reports).where(F.col("report_kind") == "one_to_one")
    best = cur.groupBy("run_id").agg(
        F.count("*").cast("int").alias("prefixes"),
        F.max("auc_valid").alias("best_auc_valid"),
        F.max_by("auc_valid", "model_index").alias("full_auc_valid"),
    )
    top = cur.join(best, "run_id").where(F.col("auc_valid") == F.col("best_auc_valid"))
    first = top.groupBy("run_id").agg(F.min_by(F.struct("model_index", "vars_used"), "model_index").alias("_b"))
    return best.join(first, "run_id", "left").select(
        "run_id", "prefixes", F.col("_b.model_index").cast("int").alias("best_prefix"), "best_auc_valid",
        F.col("_b.vars_used").alias("features"), "full_auc_valid")


def run_summary(reports: DataFrame, limit: float = DEFAULT_LIMIT) -> DataFrame:
    """One row per run: baseline quality, curve length, elimination rounds and how it stopped."""
    cur = current_reports(reports)
    kind = F.col("report_kind")
    s = cur.groupBy("run_id").agg(
        F.min_by("project", "written_at").alias("project"),
        F.min("written_at").alias("started_at"),
        F.max("written_at").alias("finished_at"),
        F.max(F.when(kind == "complete", F.col("auc_valid"))).alias("complete_auc_valid"),
        F.count(F.when(kind == "one_to_one", 1)).cast("int").alias("curve_models"),
        F.count(F.when(kind == "variable_reduction", 1)).cast("int").alias("rounds"),
        F.max_by(F.col("auc_train"), F.when(kind == "variable_reduction", F.col("model_index"))).alias("final_auc_train"),
    )
    o = _run_outcomes(reports, limit).select("run_id", "stop_reason")
    return s.join(o, "run_id", "left").select(
        "run_id", "project", "started_at", "finished_at", "complete_auc_valid", "curve_models", "rounds",
        F.when(F.col("rounds") > 0, F.col("final_auc_train")).alias("final_auc_train"), "stop_reason")


def report_scan(reports: DataFrame) -> DataFrame:
    """One row per report row and importance element, with the element's feature and level."""
    e = reports.select("run_id", "report_kind", "model_index", "written_at",
                       F.posexplode("varimp").alias("_i", "_e"))
    v = F.col("_e.variable")
    return e.select(
        "run_id", "report_kind", "model_index", "written_at",
        (F.col("_i") + 1).cast("int").alias("position"),
        v.alias("variable"),
        F.col("_e.relative_importance").alias("relative_importance"),
        F.col("_e.scaled_importance").alias("scaled_importance"),
        F.col("_e.percentage").alias("percentage"),
        feature_of(v).alias("feature"), level_of(v).alias("level"),
    )
