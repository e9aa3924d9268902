"""Helpers for any Hadoop-compatible file system. None of them delete or overwrite data."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
# By default, the file stream source silently skips files that arrive with a modification time over a week old.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a plain path or a URI."""
    return posixpath.join(folder, *names)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not exist."""
    require_path_absent(spark, target)
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths under a folder that Spark's readers skip by name, without descending into hidden folders.

    The file system evaluates the globs one level at a time, so other paths are never transferred to Python.
    """
    fs, _ = _get_filesystem_and_path(spark, folder)
    level_glob, hidden_paths = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", qualify_path(spark, folder)),
        [],
    )

    def glob_status(pattern: str):
        return fs.globStatus(_get_filesystem_and_path(spark, pattern)[1]) or ()

    while glob_status(level_glob):
        hidden_paths += [
            status.getPath().toString()
            for status in glob_status(f"{level_glob}/{{[_.]*,*._COPYING_}}")
        ]
        level_glob += "/{[!_.]*,_*=*}"
    return sorted(
        {
            path
            for path in hidden_paths
            if not fnmatchcase(posixpath.basename(path), "_*=*")
        }
    )


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def get_folder_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, so callers can fail before doing any work."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; write to a new location")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results that is shared by all executors.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local mode falls back to a temporary
    folder when it is unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="itemflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return join_path(
        get_shared_folder(spark), "itemflow", f"{label}-{uuid.uuid4().hex}"
    )


def find_committed_attempt(spark: SparkSession, path: str) -> str | None:
    """Return the attempt folder under ``path`` that :func:`write_once` committed, if any."""
    attempts = (join_path(path, name) for name in list_child_names(spark, path))
    return next(
        (
            attempt
            for attempt in attempts
            if exists(spark, join_path(attempt, SUCCESS_MARKER))
        ),
        None,
    )


def write_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> str:
    """Run a Spark write unless an earlier run committed it, and return the committed folder.

    Each attempt writes to its own folder and counts as committed only once Spark adds the success
    marker. Partial output from a crash is therefore never read and never blocks a retry.
    """
    attempt = find_committed_attempt(spark, path)
    if attempt is None:
        attempt = join_path(path, f"attempt={uuid.uuid4()}")
        write_fn(attempt)
        if not exists(spark, join_path(attempt, SUCCESS_MARKER)):
            raise RuntimeError(
                f"no {SUCCESS_MARKER} in {attempt}; the output committer must mark finished jobs"
            )
    return attempt
