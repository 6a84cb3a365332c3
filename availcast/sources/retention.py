"""Find data made obsolete by reruns and merges. Deletion is left to the data owner."""

from collections.abc import Collection, Iterator

from pyspark.sql import SparkSession

from availcast.sources.datasets import (
    PUBLISHED_DIR,
    list_version_paths,
    published_version_paths,
)
from availcast.sources.filesystem import Journal, StoragePath


def obsolete_folders(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Recursively find superseded and orphaned directories under ``output_dir``.

    In-progress writes appear orphaned, so call this only when no job is writing there.
    """
    return _walk(spark, output_dir, published=None)


def _walk(
    spark: SparkSession, path: str, published: Collection[str] | None
) -> Iterator[str]:
    location = StoragePath(spark, path)
    child_names = location.names() if location.is_folder() else []
    if PUBLISHED_DIR in child_names:
        published = published_version_paths(spark, path)
    if "journal" in child_names:
        yield from _unreferenced_parts(spark, path)
    elif version_paths := list_version_paths(spark, path):
        yield from sorted(
            set(version_paths) - set(version_paths if published is None else published)
        )
    else:
        for name in child_names:
            if name not in ("checkpoint", PUBLISHED_DIR):
                yield from _walk(spark, f"{path}/{name}", published)


def _unreferenced_parts(spark: SparkSession, table_path: str) -> Iterator[str]:
    entry = Journal(spark, f"{table_path}/journal").entry
    active_paths = {
        path for paths in entry.get("partitions", {}).values() for path in paths
    }
    for write_dir in StoragePath(spark, f"{table_path}/data").names():
        for name in StoragePath(spark, f"{table_path}/data/{write_dir}").names():
            if (
                name.startswith("part=")
                and f"data/{write_dir}/{name}" not in active_paths
            ):
                yield f"{table_path}/data/{write_dir}/{name}"
    progress_markers = entry.get("progress", {}).values()
    active_manifests = {
        name
        for marker in progress_markers
        if isinstance(marker, list)
        for name in marker
    }
    for manifest in StoragePath(spark, f"{table_path}/files").names():
        if f"files/{manifest}" not in active_manifests:
            yield f"{table_path}/files/{manifest}"
