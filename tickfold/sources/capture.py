"""Read a topic's capture files: text files in nested folders, with one message per line."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from tickfold.files import Location
from tickfold.schemas import MESSAGE_COLUMN
from tickfold.sources.dataset import file_stream_options

_NON_BLANK_PATTERN = r"[^ \t]"
# File and folder names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)
_HIDDEN_FOLDER_PATTERN = re.compile(r"\..*|_(?!(common_)?metadata)[^=]*", re.DOTALL)
_VISIBLE_PREFIX = "copy-"
# Hadoop's default local file system can't open files with a colon in their name.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class CaptureFolder:
    """A source for all files under ``root``, including hidden ones.

    Spark ignores names that start with a dot or an underscore. Those rare files are read from
    ``copies``, a folder that should be kept with the stream's checkpoint.
    """

    root: Location
    copies: Location

    def copy_hidden_files(self) -> None:
        """Copy each hidden file to a visible path, once. Raise if a file can't be read."""
        self.copies.make_folder()
        for *folders, name in self.root.walk():
            if _HIDDEN_FILE_PATTERN.fullmatch(name) or any(
                map(_HIDDEN_FOLDER_PATTERN.fullmatch, folders)
            ):
                visible_path = "/".join(
                    _VISIBLE_PREFIX + part for part in (*folders, name)
                )
                (self.copies / visible_path).copy_from(
                    self.root / "/".join([*folders, name])
                )

    def stream_files(self) -> DataFrame:
        """Stream each file's relative ``file_path``, ``file_size`` and unmodified ``file_text``."""
        original_path = regexp_replace("file_path", rf"(\A|/){_VISIBLE_PREFIX}", "$1")
        copied_files = _stream_visible_files(self.copies).withColumn(
            "file_path", original_path
        )
        return _stream_visible_files(self.root).union(copied_files)


def _stream_visible_files(root: Location) -> DataFrame:
    reader = root.spark.readStream.options(
        **file_stream_options(root.spark), **_RAW_LOCAL_FS_OPTIONS
    )
    root_prefix_pattern = rf"\A[^:]+:(?://[^/]*)?(?:/[^/]+){{{root.depth()}}}/"
    relative_uri = regexp_replace(col("_metadata.file_path"), root_prefix_pattern, "")
    return reader.text(root.path, wholetext=True, recursiveFileLookup=True).select(
        # Plus signs are literal in a path, so escape them or url_decode turns them into spaces.
        url_decode(replace(relative_uri, lit("+"), lit("%2B"))).alias("file_path"),
        col("_metadata.file_size").alias("file_size"),
        col("value").alias("file_text"),
    )


def split_lines(files: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Explode ``file_text`` into non-blank lines, keeping ``file_path`` and ``extra_columns``."""
    # Splitting on one character avoids a regex. CRLF leaves a blank line, which is filtered out.
    text = replace("file_text", lit("\r"), lit("\n"))
    lines = files.select(
        "file_path", *extra_columns, explode(split(text, "\n")).alias(MESSAGE_COLUMN)
    )
    return lines.filter(col(MESSAGE_COLUMN).rlike(_NON_BLANK_PATTERN))
