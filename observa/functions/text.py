"""Column functions for names and labels: casing, particles, aliases, accents and codes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter runs and non-letter runs, in order; joining them gives back the original text.
_RUNS = r"(\p{L}+|[^\p{L}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_runs(text: Column, fn) -> Column:
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_RUNS), 1), fn), "")


def _title_run(run: Column) -> Column:
    return F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30)))


def _word_case(run: Column, words: Mapping[str, str]) -> Column:
    out = run
    for old, new in reversed(list(words.items())):
        out = F.when(run == F.lit(old), F.lit(new)).otherwise(out)
    return out


def title_case(text: Column | str, words: Mapping[str, str] | None = None) -> Column:
    """Title case where any non-letter starts a word (``D'Água``, ``Apart-Hotel``).

    ``words`` then replaces whole words (letter runs), e.g. to lower-case particles.
    Unlike ``initcap``, which only splits on spaces, this follows letter boundaries.
    """
    t = _col(text)
    if words:
        return _map_runs(t, lambda r: _word_case(_title_run(r), words))
    return _map_runs(t, _title_run)


# Word runs (letters, digits, underscore) and the runs between them.
_WORD_RUNS = r"([\p{L}\p{N}_]+|[^\p{L}\p{N}_]+)"


def recase_words(text: Column | str, words: Mapping[str, str]) -> Column:
    """Replace whole words by the mapping; other text is unchanged.

    A word is a maximal run of letters, digits and underscores, so ``De`` is replaced in
    ``Casa De Pedra`` but not inside ``Dedo`` or ``De2``.
    """
    t = _col(text)
    return F.array_join(
        F.transform(F.regexp_extract_all(t, F.lit(_WORD_RUNS), 1), lambda r: _word_case(r, words)), ""
    )


def sentence_case(text: Column | str) -> Column:
    """First character upper-case and the rest lower-case."""
    t = _col(text)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def strip_numbers(text: Column | str) -> Column:
    """Remove every whitespace character (no-break space included) followed by digits."""
    return F.regexp_replace(_col(text), r"(?U)\s\d+", "")


def squash_spaces(text: Column | str) -> Column:
    """Runs of white space (no-break space included) become one space; outer spaces go."""
    return F.regexp_replace(F.regexp_replace(_col(text), r"(?U)\s+", " "), r"^ | $", "")


def replace_values(text: Column | str, aliases: Mapping[str, str]) -> Column:
    """Whole-value replacement: a value equal to a key becomes its alias; others pass."""
    t = _col(text)
    out = t
    for old, new in reversed(list(aliases.items())):
        out = F.when(t == F.lit(old), F.lit(new)).otherwise(out)
    return out


def replace_ordered(text: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Literal substring replacements applied one after another (never regular expressions)."""
    out = _col(text)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def fold_accents(text: Column | str, accented: str, plain: str) -> Column:
    """Map each accented character to its plain twin, character by character."""
    return F.translate(_col(text), accented, plain)


def normalize_code(code: Column | str) -> Column:
    """Activity code without its punctuation: ``5510-8/01`` becomes ``5510801``."""
    return F.translate(_col(code), "-/", "")


def pad_code(code: Column | str, width: int = 7) -> Column:
    """Pad a code on the left with zeros to ``width``; longer codes are kept whole."""
    c = _col(code)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)
