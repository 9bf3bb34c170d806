"""Where jobs keep intermediate and scratch outputs.

Everything a job writes for its own use goes under the session's checkpoint folder, which on a
cluster must be shared storage that every executor can reach. The folder comes from the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). Only a session running in local
mode, where the machine's own disk is the whole cluster, gets a fresh temporary folder when none
is set; on a cluster a missing setting is an error.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which ``DataFrame.checkpoint`` also uses."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        else:
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to shared storage before running"
            )
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_scratch(df, name: str):
    """Writes ``df`` to a new folder under the work folder and reads it back."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Checkpoints ``df`` into the work folder (eagerly) and returns the checkpointed frame.

    Used where a result must outlive inputs that are released right after, and to cut long
    lineage; a lost executor then recomputes nothing before the checkpoint.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Tasks that share the work on a table stored in a single file split.
SINGLE_SPLIT_TASKS = 32


def spread(df):
    """``df``, dealt out to SINGLE_SPLIT_TASKS tasks if it is stored in a single file split.

    Otherwise it would be parsed, and a model trained, in a single task. Any larger input keeps
    its partitions. No result depends on how rows are dealt.
    """
    return df.repartition(SINGLE_SPLIT_TASKS) if df.rdd.getNumPartitions() == 1 else df
