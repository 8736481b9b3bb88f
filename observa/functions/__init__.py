"""Column functions: every function here maps Columns to a Column and stays inside the JVM."""

from observa.functions.codes import (
    band,
    decimal_comma,
    decode,
    file_month,
    file_name,
    file_stem,
    is_lock_file,
    is_movement_file,
    month_date,
    movement_class,
    movement_tag,
    movement_weight,
    reverse_sign,
    whole_number,
    year_of_month,
)
from observa.functions.text import (
    fold_accents,
    normalize_code,
    pad_code,
    recase_words,
    replace_ordered,
    replace_values,
    sentence_case,
    squash_spaces,
    strip_numbers,
    title_case,
)
