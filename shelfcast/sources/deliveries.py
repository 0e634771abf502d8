"""Write deliveries that arrive as rows of binary content to a landing folder.

Each landed file is named ``delivery~<id>`` plus its extension. The original file name stays in the
deliveries table, so it can have any length, contain any character and need not be unique.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.filesystem import Location
from shelfcast.sources.task_files import resolve

_SUFFIX_PATTERN = r"\.[A-Za-z0-9]{1,16}"
_LANDED_FILE_PATTERN = rf"/delivery~(-?[0-9]+)(?:{_SUFFIX_PATTERN})?\z"
_TEMP_FILE_PATTERN = r"/\.delivery~-?[0-9]+~[0-9]+\.draft\z"


def land_deliveries(deliveries: DataFrame, folder: str) -> int:
    """Write each row's ``content`` as a file in ``folder`` and return the number of files.

    Executors write to a hidden temporary file and then rename it, so a file stream never sees a
    partial file and task retries are idempotent.
    """
    target = Location(deliveries.sparkSession, folder)
    target.make_folder()
    qualified_path = target.qualified

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve(qualified_path)
        attempt_id = TaskContext.get().taskAttemptId()
        for batch in batches:
            for delivery_id, name, content in zip(*batch.columns):
                temp_path = f"{base_path}/.delivery~{delivery_id}~{attempt_id}.draft"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                suffix = re.search(rf"(?:{_SUFFIX_PATTERN})?\Z", name.as_py())[0]
                fs.move(temp_path, f"{base_path}/delivery~{delivery_id}{suffix}")
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = deliveries.select("delivery_id", "file_name", "content").mapInArrow(
        write_files, "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def with_file_provenance(files: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    """Add ``delivery_id`` (null if there is none) and ``file_name`` columns for each ``path``.

    The file name is looked up in ``deliveries``, falling back to the path's basename. Temporary
    files left by failed landing tasks are filtered out.
    """
    provenance_df = files.filter(~F.col("path").rlike(_TEMP_FILE_PATTERN)).withColumns(
        {
            "delivery_id": F.regexp_extract("path", _LANDED_FILE_PATTERN, 1).try_cast(
                "bigint"
            ),
            "file_name": F.substring_index("path", "/", -1),
        }
    )
    if deliveries is None:
        return provenance_df
    original_names_df = deliveries.selectExpr(
        "delivery_id", "file_name AS delivered_as"
    )
    return (
        provenance_df.join(original_names_df, "delivery_id", "left")
        .withColumn("file_name", F.coalesce("delivered_as", "file_name"))
        .drop("delivered_as")
    )
