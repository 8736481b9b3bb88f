"""Column functions for codes, numbers, months and file names of the movement files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from observa import domain


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Last component of a path (after the final ``/`` or ``\\``)."""
    return F.substring_index(F.substring_index(_col(path), "/", -1), "\\", -1)


def file_stem(path: Column | str, extension: str = ".csv") -> Column:
    """File name without its folder and the given extension (compared case-insensitively)."""
    name = file_name(path)
    n = len(extension)
    has_ext = F.lower(F.substring(name, -n, n)) == extension.lower()
    return F.when(has_ext, F.substring(name, F.lit(1), F.length(name) - n)).otherwise(name)


def is_lock_file(path: Column | str) -> Column:
    """True for editor lock files, whose name starts with ``~``."""
    return file_name(path).startswith("~")


def _first_tag_position(name: Column, tags: Iterable[str]) -> Column:
    # 1-based position of the leftmost tag in the name, null when there is none. Plain string
    # search: the tag is evaluated on every line, so it avoids a regular expression.
    positions = [F.when(F.instr(name, t) > 0, F.instr(name, t)) for t in tags]
    return positions[0] if len(positions) == 1 else F.least(*positions)


def is_movement_file(path: Column | str, tags: Iterable[str] = domain.MOVEMENT_TAGS) -> Column:
    """True when the file name holds a tag and is not a lock file: the lines the ledger keeps.

    Equivalent to ``movement_tag(path).isNotNull()`` but cheaper as a filter, which lets the
    tag itself be computed once, in the projection.
    """
    name = file_name(path)
    found = None
    for t in tags:
        hit = F.instr(name, t) > 0
        found = hit if found is None else found | hit
    return ~name.startswith("~") & found


def movement_tag(path: Column | str, tags: Iterable[str] = domain.MOVEMENT_TAGS) -> Column:
    """The first of the tags (MOV, FOR, EXC) in the file name, one tag per file.

    Lock files (``~`` prefix) and names holding none of the tags give null, so their lines are
    left out of the ledger. All tags have the same length.
    """
    tags = tuple(tags)
    name = file_name(path)
    pos = _first_tag_position(name, tags)
    return F.when(~name.startswith("~") & pos.isNotNull(), F.substring(name, pos, F.lit(len(tags[0]))))


def file_month(path: Column | str, tags: Iterable[str] = domain.MOVEMENT_TAGS) -> Column:
    """The six-digit ``yyyyMM`` directly after the file's tag (its first token), as an int.

    Null when the tag is not followed by six digits, or the file has no tag.
    """
    tags = tuple(tags)
    name = file_name(path)
    pos = _first_tag_position(name, tags)
    digits = F.substring(name, pos + len(tags[0]), F.lit(6))
    six_digits = (F.length(digits) == 6) & (F.translate(digits, "0123456789", "") == "")
    return F.when(~name.startswith("~") & pos.isNotNull() & six_digits, digits.cast("int"))


def reverse_sign(sign: Column | str, is_reversal: Column) -> Column:
    """On reversal rows 1 and -1 swap and anything else becomes null; other rows keep the sign."""
    s = _col(sign)
    return (
        F.when(~is_reversal, s)
        .when(s == 1, F.lit(-1))
        .when(s == -1, F.lit(1))
        .cast("int")
    )


def movement_weight(tag: Column | str) -> Column:
    """-1 for an exclusion line and +1 otherwise: exclusions count against what they cancel."""
    return F.when(_col(tag) == domain.TAG_EXCLUSION, F.lit(-1)).otherwise(F.lit(1))


def movement_class(movement_type: Column | str) -> Column:
    """'Admissões', 'Desligamentos' or null from the movement type code."""
    t = _col(movement_type)
    return (
        F.when(t.isin(*domain.ADMISSION_CODES), F.lit(domain.ADMISSION_LABEL))
        .when(t.isin(*domain.DISMISSAL_CODES), F.lit(domain.DISMISSAL_LABEL))
    )


def band(value: Column | str, bands: Iterable[tuple[float, float, str]]) -> Column:
    """Label of the right-closed interval ``(lower, upper]`` holding the value; null outside."""
    v = _col(value)
    out = None
    for lower, upper, label in bands:
        cond = (v > F.lit(lower)) & (v <= F.lit(upper))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def whole_number(text: Column | str) -> Column:
    """Text without surrounding spaces read as an int; junk and decimals give null."""
    return F.trim(_col(text)).try_cast("int")


def decimal_comma(text: Column | str, data_type: str = "double") -> Column:
    """Decimal-comma text read as a number: commas become dots, then a lenient cast.

    A thousands separator (``1.234,56``) leaves two dots and so gives null, like any junk.
    """
    return F.replace(_col(text), F.lit(","), F.lit(".")).try_cast(data_type)


def month_date(month: Column | str) -> Column:
    """``yyyyMM`` month as the text ``yyyyMM01``."""
    return F.concat(_col(month).cast("string"), F.lit("01"))


def year_of_month(month: Column | str) -> Column:
    """Year of a ``yyyyMM`` month: its first four digits, as an int."""
    return F.substring(_col(month).cast("string"), 1, 4).cast("int")


def decode(code: Column | str, labels: Mapping[int | str, str]) -> Column:
    """Display label of a code from a dictionary; unknown codes and nulls give null."""
    c = _col(code)
    out = None
    for key, label in labels.items():
        out = F.when(c == F.lit(key), F.lit(label)) if out is None else out.when(c == F.lit(key), F.lit(label))
    return out
