"""Column functions on small rows built here, odd rows included."""

from pyspark.sql import functions as F

from observa import domain
from observa.functions import (
    band,
    decimal_comma,
    decode,
    file_month,
    file_name,
    file_stem,
    is_movement_file,
    fold_accents,
    movement_tag,
    normalize_code,
    pad_code,
    recase_words,
    replace_ordered,
    replace_values,
    reverse_sign,
    sentence_case,
    squash_spaces,
    strip_numbers,
    title_case,
    whole_number,
    year_of_month,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_title_case_breaks_words_at_any_non_letter(spark):
    got = one_col(spark, ["POUSADA D'ÁGUA", "apart-hotel", "", None, "3 irmãos", "ÂNCORA do sul"], title_case)
    assert got == ["Pousada D'Água", "Apart-Hotel", "", None, "3 Irmãos", "Âncora Do Sul"]


def test_title_case_matches_python_on_letters(spark):
    samples = ["HOTEL SÃO JOSÉ", "bar-e-restaurante", "o'neil's place", "ÇAPÁ--ÍNDIO"]
    got = one_col(spark, samples, title_case)
    assert got == [s.title() for s in samples]


def test_recase_words_whole_words_only(spark):
    words = {"De": "de", "E": "e"}
    got = one_col(spark, ["Casa De Pedra E Sol", "Dedo Estrela", "De2 E", None], lambda c: recase_words(c, words))
    assert got == ["Casa de Pedra e Sol", "Dedo Estrela", "De2 e", None]


def test_category_rules_restore_mei(spark):
    got = one_col(
        spark,
        ["PRESTADOR ESPECIALIZADO EM SEGMENTOS TURÍSTICOS - MEI", "AGÊNCIA DE TURISMO", "MEIOS DE HOSPEDAGEM"],
        lambda c: title_case(c, dict(domain.CATEGORY_NAME_RULES)),
    )
    assert got == [
        "Prestador Especializado em Segmentos Turísticos - MEI",
        "Agência de Turismo",
        "Meios de Hospedagem",
    ]


def test_strip_numbers_handles_no_break_space(spark):
    got = one_col(spark, ["Hotel\u00a0123", "Bar 12 e 3", "Hotel123", None], strip_numbers)
    assert got == ["Hotel", "Bar e", "Hotel123", None]


def test_squash_spaces(spark):
    got = one_col(spark, ["  a  b  c ", "x", ""], squash_spaces)
    assert got == ["a b c", "x", ""]


def test_sentence_case_and_codes(spark):
    assert one_col(spark, ["ALOJAMENTO E ALIMENTAÇÃO", None], sentence_case) == ["Alojamento e alimentação", None]
    assert one_col(spark, ["5510-8/01", "55.10-8", None], normalize_code) == ["5510801", "55.108", None]
    assert one_col(spark, ["551080", "5510801", "12345678", None], lambda c: pad_code(c, 7)) == [
        "0551080", "5510801", "12345678", None,
    ]
    assert one_col(spark, ["SÃO JOÃO D'ALIANÇA", "ANHANGÜERA"], lambda c: fold_accents(c, domain.ACCENTED_CAPITALS, domain.ASCII_CAPITALS)) == [
        "SAO JOAO D'ALIANCA", "ANHANGUERA",
    ]


def test_aliases_are_whole_value(spark):
    got = one_col(spark, ["Bom Jesus", "Bom Jesus de Goiás", None], lambda c: replace_values(c, domain.REGISTRY_MUNICIPALITY_ALIASES))
    assert got == ["Bom Jesus de Goiás", "Bom Jesus de Goiás", None]


def test_replace_ordered_is_literal(spark):
    pairs = [(".", "-"), ("a-", "b")]
    assert one_col(spark, ["a.c", "x"], lambda c: replace_ordered(c, pairs)) == ["bc", "x"]


def test_file_names_tags_and_months(spark):
    paths = [
        "novo_caged/2020/202001/CAGEDMOV202001-000.txt",
        "dir\\CAGEDEXC202105.txt",
        "x/~CAGEDFOR202001.txt",
        "x/CAGEDFORX202001.txt",
        "x/readme.txt",
        "x/CAGEDMOV20200.txt",
    ]
    assert one_col(spark, paths, file_name)[1] == "CAGEDEXC202105.txt"
    assert one_col(spark, paths, movement_tag) == ["MOV", "EXC", None, "FOR", None, "MOV"]
    assert one_col(spark, paths, file_month) == [202001, 202105, None, None, None, None]
    assert one_col(spark, ["a/B C.csv", "a/x.CSV", "y"], lambda c: file_stem(c, ".csv")) == ["B C", "x", "y"]


def test_reverse_sign_only_on_reversals(spark):
    df = spark.createDataFrame(
        [(1, True), (-1, True), (0, True), (None, True), (2, False), (None, False)], "s int, rev boolean"
    )
    got = [r[0] for r in df.select(reverse_sign("s", F.col("rev"))).collect()]
    assert got == [-1, 1, None, None, 2, None]


def test_bands_are_right_closed(spark):
    ages = one_col(spark, [0, 17, 18, 64, 65, 1000, 1001, None], lambda c: band(c, domain.AGE_BANDS), "int")
    assert ages == [None, "1-Até 17 anos", "2-De 18 a 24 anos", "6-De 50 a 64 anos", "7-De 65 anos ou mais",
                    "7-De 65 anos ou mais", None, None]
    hours = one_col(spark, [-1.0, 0.0, 14.0, 14.5, 44.0, 48.5], lambda c: band(c, domain.HOURS_BANDS), "double")
    assert hours == [None, "1-Até 14 horas", "1-Até 14 horas", "2-De 15 a 39 horas", "3-De 40 a 44 horas",
                     "5-De 49 ou mais horas"]


def test_number_parsing_is_lenient(spark):
    assert one_col(spark, [" 49", "x", "", "7.0", None, "0"], whole_number) == [49, None, None, None, None, 0]
    got = one_col(spark, ["1791,59", "1.234,56", "x", "", None, "0"], lambda c: decimal_comma(c, "double"))
    assert got == [1791.59, None, None, None, None, 0.0]
    assert one_col(spark, [202001, None], year_of_month, "int") == [2020, None]


def test_decode_unknown_codes_to_null(spark):
    assert one_col(spark, [1, 3, 9, 2, None], lambda c: decode(c, domain.SEX_LABELS), "int") == [
        "Masculino", "Feminino", "Não Identificado", None, None,
    ]


def test_movement_file_filter_agrees_with_tag(spark):
    paths = ["a/CAGEDMOV202001.txt", "a/~CAGEDMOV202001.txt", "a/readme.txt", "a\\\\x\\\\CAGEDEXC.txt", "MOVFOR", None]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select(is_movement_file("p").alias("f"), movement_tag("p").isNotNull().alias("t")).collect()
    assert [bool(r.f) for r in got] == [r.t for r in got]
