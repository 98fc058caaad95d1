"""Column functions for parsing input file paths. Paths are not percent-decoded or trimmed."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring_index, when

from itemflow.schemas import MONITORED_EXTENSIONS


def local_path(path: Column | str) -> Column:
    """Strip the `file:` or `file://` scheme from the path. Other schemes are left unchanged."""
    return regexp_replace(path, r"\Afile:(//|(?=/))", "")


def file_name(path: Column | str) -> Column:
    """Return the last segment of the path."""
    return substring_index(path, "/", -1)


def file_suffix(path: Column | str) -> Column:
    """Return the text after the file name's last dot, or '' if there is none. Leading dots are ignored."""
    name = regexp_replace(file_name(path), r"\A\.+", "")
    return when(name.contains("."), substring_index(name, ".", -1)).otherwise("")


def file_extension(path: Column | str) -> Column:
    """Return the lowercased file suffix."""
    return lower(file_suffix(path))


def is_monitored(
    path: Column | str, extensions: Sequence[str] = MONITORED_EXTENSIONS
) -> Column:
    """Check whether the file has one of the given extensions, ignoring case."""
    return file_extension(path).isin([extension.lower() for extension in extensions])
