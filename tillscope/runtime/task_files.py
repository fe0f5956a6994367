"""File access from executor tasks, where Spark's Hadoop file systems are unavailable."""

from urllib.parse import quote

from pyarrow import fs

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and the path within it."""
    scheme, location = path.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )
