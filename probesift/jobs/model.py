"""Model jobs over the 10% keyed samples of the subscriber tables.

The samples are saved once as snapshots below ``spark.checkpoint.dir`` and
reused by later jobs.
"""

from __future__ import annotations

import hashlib
import logging
import time
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probesift.jobs import common
from probesift.operators import encoding as E
from probesift.operators import history as H
from probesift.operators import prepare as P
from probesift.operators import ranking as R
from probesift.operators.dictionary import FeatureRoles
from probesift.plans import curve as C
from probesift.plans import elimination as EL
from probesift.plans import model as MD
from probesift.plans import together as TG
from probesift.settings import PROBE, LearnerSettings, project_folder, shared_dir
from probesift.sources import snapshot as S
from probesift.sources.reports import write_report_csv
from probesift.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

FRACTION = 0.1

# Reference SQL: the keyed 10% samples of both tables.
CACHED_SAMPLE_SQL = """
SELECT 'train' AS dataset, * FROM subscriber_train
WHERE ('0x' || substr(md5('sample:' || LineID), 1, 8))::BIGINT / 4294967296.0 < 0.1
UNION ALL
SELECT 'valid', * FROM subscriber_valid
WHERE ('0x' || substr(md5('sample:' || LineID), 1, 8))::BIGINT / 4294967296.0 < 0.1
"""

# Reference SQL: the saved training sample read back.
PARQUET_SCAN_SQL = """
SELECT * FROM subscriber_train
WHERE ('0x' || substr(md5('sample:' || LineID), 1, 8))::BIGINT / 4294967296.0 < 0.1
"""

# Reference SQL: the training table written and read back unchanged.
PARQUET_SINK_SQL = "SELECT * FROM subscriber_train"


@dataclass
class Inputs:
    """Typed, labelled datasets and their binned rows, cached for fitting."""

    data: TG.Binned
    train: DataFrame
    valid: DataFrame
    roles: FeatureRoles
    ignored: list[str]
    width: int
    identity: str


def samples(spark: SparkSession, data_dir: str) -> tuple[S.Sample, S.Sample]:
    """The saved keyed samples of both tables (built on first use)."""
    root = f"{shared_dir(spark)}/probesift/snapshots"
    key = P.find_column(common.train(spark, data_dir).columns, common.KEY)
    tr = S.cached_sample(spark, table_path(data_dir, common.TRAIN), root, key, FRACTION)
    va = S.cached_sample(spark, table_path(data_dir, common.VALID), root, key, FRACTION)
    return tr, va


def typed(spark: SparkSession, data_dir: str, train: DataFrame, valid: DataFrame, with_probe: bool) -> tuple[DataFrame, DataFrame, FeatureRoles]:
    """Both datasets typed by the dictionary and labelled, and their features."""
    roles = common.roles(spark, data_dir)
    train, valid = P.prepare_dataset(train, roles), P.prepare_dataset(valid, roles)
    mapping = P.label_mapping(train, common.TARGET)
    train, valid = (P.encode_label(t, common.TARGET, mapping) for t in (train, valid))
    if with_probe:
        return P.add_probe(train, common.KEY), P.add_probe(valid, common.KEY), roles.with_probe()
    return train, valid, roles


def inputs_of(spark: SparkSession, data_dir: str, train: DataFrame, valid: DataFrame, with_probe: bool, identity: str, models: int = 1) -> Inputs:
    """Model inputs of any training and validation rows of the subscriber tables."""
    columns = train.columns
    train, valid, roles = typed(spark, data_dir, train, valid, with_probe)
    data = TG.bin_datasets(train, valid, roles, common.KEY, models)
    return Inputs(data, train, valid, roles, P.ignored_columns(columns, roles), len(columns) + with_probe, f"{identity}|probe={with_probe}")


def model_inputs(spark: SparkSession, data_dir: str, with_probe: bool, models: int = 1) -> Inputs:
    """Inputs from the saved samples, for about ``models`` models at a time."""
    tr, va = samples(spark, data_dir)
    return inputs_of(spark, data_dir, tr.rows, va.rows, with_probe, f"{tr.path}|{va.path}", models)


def baseline(spark: SparkSession, data_dir: str, settings: LearnerSettings = LearnerSettings()) -> tuple[Inputs, MD.FittedModel]:
    """The baseline model on every feature without the probe."""
    inp = model_inputs(spark, data_dir, with_probe=False)
    return inp, inp.data.fit(inp.roles, settings)


REPORT_SCHEMA = T.StructType([
    T.StructField("auc_train", T.DoubleType()), T.StructField("auc_valid", T.DoubleType()),
    T.StructField("prauc_train", T.DoubleType()), T.StructField("prauc_valid", T.DoubleType()),
    T.StructField("deleted_col", T.StringType()), T.StructField("varimp", MD.VARIMP_TYPE),
])


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete-model report: quality and importance on every allowed feature.

    Also writes it as a ';'-delimited file with a header.
    """
    inp, fitted = baseline(spark, data_dir)
    m = fitted.metrics
    row = (m["auc_train"], m["auc_valid"], m["prauc_train"], m["prauc_valid"], "",
           [tuple(r) for r in fitted.varimp_rows()])
    inp.data.unpersist()
    out = spark.createDataFrame([row], REPORT_SCHEMA)
    write_report_csv(out, project_folder(spark, data_dir, "model_complete"))
    return out


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted-tree model on the active features and summarise it."""
    inp, fitted = baseline(spark, data_dir)
    inp.data.unpersist()
    s = LearnerSettings()
    row = (s.trees, s.max_depth, sorted(inp.roles.features), len(fitted.variables), inp.train.count(),
           fitted.metrics["auc_train"], fitted.metrics["auc_valid"])
    return spark.createDataFrame([row], "trees int, max_depth int, features array<string>, variables int, "
                                        "train_rows bigint, auc_train double, auc_valid double")


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline model's churn probability for every sample row."""
    inp, fitted = baseline(spark, data_dir)
    inp.data.unpersist()
    train, valid = (fitted.model.score(t, [common.KEY, "label"]) for t in (inp.train, inp.valid))
    return (train.select(F.lit("train").alias("dataset"), "*").union(valid.select(F.lit("valid").alias("dataset"), "*"))
            .withColumnRenamed(common.KEY, "lineid"))


def variable_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline model's variables ranked by gain, with their feature and level."""
    inp, fitted = baseline(spark, data_dir)
    inp.data.unpersist()
    return MD.importance_frame(spark, fitted)


def reduction_report(spark: SparkSession, data_dir: str) -> str:
    """The folder of the project's variable-reduction report, which every round is appended to."""
    return project_folder(spark, data_dir, "variable_reduction")


def elimination_round(spark: SparkSession, data_dir: str,
                      settings: LearnerSettings = LearnerSettings()) -> DataFrame:
    """Round 0 of probe elimination: every feature plus the probe, appended to the report."""
    inp = model_inputs(spark, data_dir, with_probe=True)
    res = EL.probe_elimination(inp.data, inp.roles, inp.ignored, inp.width, settings, max_rounds=1,
                               report_path=reduction_report(spark, data_dir))
    inp.data.unpersist()
    return res.report.select("auc_train", "auc_valid", "prauc_train", "prauc_valid", "deleted_col", "varimp",
                             "vars_removed", "number_vars_removed", "number_vars_used")


def probe_elimination(spark: SparkSession, data_dir: str,
                      settings: LearnerSettings = LearnerSettings()) -> DataFrame:
    """Probe elimination rounds until training AUC drops below 0.85 or nothing is below the probe."""
    inp = model_inputs(spark, data_dir, with_probe=True)
    res = EL.probe_elimination(inp.data, inp.roles, inp.ignored, inp.width, settings, limit=0.85,
                               report_path=reduction_report(spark, data_dir))
    inp.data.unpersist()
    log.info("selected features: %s", res.selected)
    S.write_snapshot(spark.createDataFrame([(f,) for f in res.selected], "feature string"),
                     project_folder(spark, data_dir, "selected_features"))
    return res.report.select("round", "auc_train", "auc_valid", "prauc_train", "prauc_valid", "varimp",
                             "vars_removed", "number_vars_removed", "number_vars_used", "stop_reason")


def continue_eliminations(spark: SparkSession, data_dir: str, settings: LearnerSettings = LearnerSettings(),
                          limit: float = 0.85) -> dict[int, EL.EliminationResult]:
    """Continue every unfinished run in the project's variable-reduction report.

    Logged rounds are not fitted again; new ones are appended to the same report.
    Returns each continued run's new rounds and selection by run_id.
    """
    path = reduction_report(spark, data_dir)
    logged = spark.read.parquet(path)
    inp = model_inputs(spark, data_dir, with_probe=True)
    features = [f for f in inp.roles.features if f != PROBE]
    last = H.rounds(logged).groupBy("run_id").agg(F.max_by("vars_removed", "round").alias("gone"))
    results = {}
    for r in H.elimination_resume(logged, features, limit).join(last, "run_id").orderBy("run_id").collect():
        gone = [v for v in r.gone if v not in inp.ignored]
        results[r.run_id] = EL.probe_elimination(
            inp.data, inp.roles, inp.ignored, inp.width, settings, limit=limit, start_round=r.next_round,
            removed=gone + list(r.new_removals), passing=[f for f in features if f not in gone],
            report_path=path, run_id=r.run_id)
    inp.data.unpersist()
    return results


def resolved_prefixes(spark: SparkSession, data_dir: str) -> list[tuple[int, list[str]]]:
    """Every accepted ranking's prefixes, as ``(ranking_id, features)``."""
    ranked = R.ranking_load(read_table(spark, data_dir, common.RANKING))
    res = R.resolve_features(ranked, common.dictionary(spark, data_dir), common.train(spark, data_dir).columns)
    rows = R.ranking_prefixes(res).orderBy("ranking_id", "prefix_len").collect()
    return [(r.ranking_id, list(r.features)) for r in rows]


def curve_of(spark: SparkSession, data_dir: str, inp: Inputs, prefixes: list[tuple[int, list[str]]],
             settings: LearnerSettings) -> DataFrame:
    """The forward curve over ``prefixes``, kept for the same inputs."""
    work = hashlib.sha256(repr((inp.identity, inp.roles, settings, prefixes)).encode()).hexdigest()[:20]
    return C.forward_curve(inp.data, prefixes, inp.width, settings, kept=project_folder(spark, data_dir, f"curve-{work}"))


def forward_curve(spark: SparkSession, data_dir: str, settings: LearnerSettings = LearnerSettings()) -> DataFrame:
    """One fresh fit per prefix of every accepted ranking, written as the curve report."""
    prefixes = resolved_prefixes(spark, data_dir)
    inp = model_inputs(spark, data_dir, with_probe=False, models=len(prefixes))
    curve = curve_of(spark, data_dir, inp, prefixes, settings)
    inp.data.unpersist()
    write_report_csv(curve.drop("written_at"), project_folder(spark, data_dir, "model_one_to_one"))
    return curve.select("ranking_id", "prefix_len", "newvar_used", "vars_used", "number_vars_used",
                        "number_vars_removed", "auc_train", "auc_valid", "prauc_train", "prauc_valid", "varimp")


def cached_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both keyed 10% samples, each saved once as a snapshot and reused afterwards."""
    tr, va = samples(spark, data_dir)
    return (tr.rows.select(F.lit("train").alias("dataset"), "*")
            .unionByName(va.rows.select(F.lit("valid").alias("dataset"), "*")))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved training sample snapshot read back as a dataset."""
    tr, _ = samples(spark, data_dir)
    return S.read_snapshot(spark, tr.path)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table written as a Parquet folder (replacing earlier content) and read back."""
    out = project_folder(spark, data_dir, "subscriber_snapshot")
    return S.write_snapshot(common.train(spark, data_dir), out)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model variables the training data encodes to."""
    roles = common.roles(spark, data_dir)
    return E.encode_features(P.prepare_dataset(common.train(spark, data_dir), roles), roles)


def encoded_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse encoded values of every row of both tables."""
    roles = common.roles(spark, data_dir)
    tr = P.prepare_dataset(common.train(spark, data_dir), roles)
    va = P.prepare_dataset(common.valid(spark, data_dir), roles)
    return E.encoded_matrix(tr, va, roles, common.KEY)


REPORT_ROW_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("project", T.StringType()),
    T.StructField("report_kind", T.StringType()), T.StructField("model_index", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("auc_train", T.DoubleType()), T.StructField("auc_valid", T.DoubleType()),
    T.StructField("prauc_train", T.DoubleType()), T.StructField("prauc_valid", T.DoubleType()),
    T.StructField("deleted_col", T.StringType()), T.StructField("varimp", MD.VARIMP_TYPE),
    T.StructField("newvar_used", T.StringType()), T.StructField("number_vars_used", T.IntegerType()),
    T.StructField("vars_used", T.ArrayType(T.StringType())), T.StructField("vars_removed", T.ArrayType(T.StringType())),
    T.StructField("number_vars_removed", T.IntegerType()), T.StructField("stop_reason", T.StringType()),
])


def selection_run(spark: SparkSession, data_dir: str, ranking_id: int | None = None,
                  project: str = "probesift", settings: LearnerSettings = LearnerSettings()) -> DataFrame:
    """The whole selection: baseline, optionally the forward curve, then probe elimination.

    ``ranking_id`` names the accepted ranking whose forward curve is wanted.
    Returns every fitted model's report row, shaped like the report history
    (plus the elimination's stop reason on its last round), and writes the
    three reports as ';' files, one per kind.
    """
    run_id = int(time.time() * 1000)
    rows = []
    inp, fitted = baseline(spark, data_dir, settings)
    m = fitted.metrics
    rows.append((run_id, project, "complete", 0, datetime.now(timezone.utc), m["auc_train"], m["auc_valid"],
                 m["prauc_train"], m["prauc_valid"], "", [tuple(r) for r in fitted.varimp_rows()],
                 None, None, None, None, None, None))
    if ranking_id is not None:
        prefixes = [p for p in resolved_prefixes(spark, data_dir) if p[0] == ranking_id]
        if not prefixes:
            raise ValueError(f"no accepted ranking {ranking_id}")
        curve = curve_of(spark, data_dir, inp, prefixes, settings)
        for r in curve.collect():
            rows.append((run_id, project, "one_to_one", r.prefix_len, r.written_at, r.auc_train, r.auc_valid,
                         r.prauc_train, r.prauc_valid, "", [tuple(v) for v in r.varimp], r.newvar_used,
                         r.number_vars_used, list(r.vars_used), None, r.number_vars_removed, None))
    inp.data.unpersist()
    probe = model_inputs(spark, data_dir, with_probe=True)
    res = EL.probe_elimination(probe.data, probe.roles, probe.ignored, probe.width, settings,
                               report_path=reduction_report(spark, data_dir), run_id=run_id, project=project)
    for r in res.report.orderBy("round").collect():
        rows.append((run_id, project, "variable_reduction", r["round"], r.written_at, r.auc_train, r.auc_valid,
                     r.prauc_train, r.prauc_valid, "", [tuple(v) for v in r.varimp], None, r.number_vars_used,
                     None, list(r.vars_removed), r.number_vars_removed, r.stop_reason))
    probe.data.unpersist()
    out = spark.createDataFrame(rows, REPORT_ROW_SCHEMA)
    write_report_csv(out.drop("stop_reason"), project_folder(spark, data_dir, "selection_reports"), partition_by="report_kind")
    return out
