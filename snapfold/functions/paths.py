"""File path matching with Hadoop-style glob patterns."""

import re

from pyspark.sql import Column

from snapfold.functions import as_column

_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}
_GLOB_TOKEN = re.compile(
    r"\{(?P<choices>[^{}]*)\}|\[(?P<negated>[!^]?)(?P<members>[^\[\]]+)\]|.", re.S
)


def matches_pattern(path: Column | str, pattern: str) -> Column:
    """Check whether the full path matches a glob with ``*``, ``?``, ``[0-9]`` or ``{a,b}``.

    Matching is case-sensitive, and wildcards never match a slash.
    """
    return as_column(path).rlike(rf"\A{_glob_to_regex(pattern)}\z")


def compile_pattern(pattern: str) -> re.Pattern:
    """Compile a glob to a regex for matching full paths in Python."""
    return re.compile(_glob_to_regex(pattern))


def glob_base_dir(pattern: str) -> str:
    """Return the deepest directory that contains every path ``pattern`` can match."""
    return re.split(r"[*?\[{]", pattern)[0].rpartition("/")[0]


def _glob_to_regex(pattern: str) -> str:
    def translate_token(token: re.Match) -> str:
        if token["choices"] is not None:
            return f"(?:{'|'.join(map(_glob_to_regex, token['choices'].split(',')))})"
        if token["members"]:
            return f"[{'^/' if token['negated'] else ''}{token['members']}]"
        return _WILDCARDS.get(token[0], re.escape(token[0]))

    return _GLOB_TOKEN.sub(translate_token, pattern)
