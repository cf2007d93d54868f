"""Session-level helpers: the shared work folder and learner defaults."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from dataclasses import dataclass, asdict

from pyspark.sql import SparkSession

#: Column name of the random probe feature.
PROBE = "random_variable"
#: Level name given to missing values of a feature.
MISSING_LEVEL = "missing(NA)"
#: Declared missing-value code carried in the dictionary, never applied.
MISSING_CODE = -987654321.0


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder, named by ``spark.checkpoint.dir``.

    Snapshots, reports and checkpoints live below it, so every executor sees
    them.  The folder is also registered as the RDD checkpoint folder, which
    long tree ensembles use to cut lineage.  A cluster session must set it; a
    local-mode session without it gets a new folder on its machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # a local-mode session runs on one machine, so a fresh local folder is shared
        folder = tempfile.mkdtemp(prefix="probesift-")
        spark.conf.set("spark.checkpoint.dir", folder)
    folder = folder.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{folder}/rdd")
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job's output."""
    return f"{shared_dir(spark)}/probesift/{name}-{uuid.uuid4().hex[:12]}"


def project_folder(spark: SparkSession, project: str, name: str) -> str:
    """The lasting place of one output of a project, the same in every run.

    ``project`` names the project, such as the folder of its tables.
    """
    project = project.rstrip("/")
    label = f"{project.rsplit('/', 1)[-1]}-{hashlib.sha256(project.encode()).hexdigest()[:12]}"
    return f"{shared_dir(spark)}/probesift/projects/{label}/{name}"


@dataclass(frozen=True)
class LearnerSettings:
    """Gradient-boosted tree settings.

    The defaults are the selection job's standard learner: 420 trees of depth
    4, learning rate 0.05, 80% row subsample, 80% feature sample, seed 42.
    """

    trees: int = 420
    max_depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42
    max_bins: int = 32
    positive_weight: float = 1.0
    #: Smallest number of rows in a tree node.  Boosting libraries commonly
    #: require a leaf's log-loss hessian sum to reach 1, which takes about 4
    #: rows at p = 0.5 and 20 or more once predictions are confident; Spark
    #: expresses the same guard against tiny leaves as a row count.
    min_node_rows: int = 20
    #: Memory for split statistics per tree level; a larger budget evaluates
    #: more nodes per pass, so each tree takes fewer Spark jobs.
    memory_mb: int = 1024

    def as_dict(self) -> dict:
        return asdict(self)
