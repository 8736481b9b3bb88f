"""Small movement rows built for tests, with the table's column order and types."""

from __future__ import annotations

MOVEMENT_SCHEMA = (
    "source_file string, line_no long, competenciamov int, uf int, municipio string, subclasse string, "
    "saldomovimentacao int, categoria int, cbo2002ocupacao string, graudeinstrucao int, idade string, "
    "horascontratuais string, racacor int, sexo int, tipoestabelecimento int, tipomovimentacao int, "
    "tipodedeficiencia int, indtrabintermitente int, indtrabparcial int, salario string, indicadoraprendiz int, "
    "tamestabjan int, origemdainformacao int, indicadordeforadoprazo int"
)
COLUMNS = [c.split()[0] for c in MOVEMENT_SCHEMA.split(", ")]

DEFAULTS = dict(
    competenciamov=202001, uf=52, municipio="520010", subclasse="5510801", saldomovimentacao=1, categoria=101,
    cbo2002ocupacao="512105", graudeinstrucao=7, idade="30", horascontratuais="44,00", racacor=3, sexo=1,
    tipoestabelecimento=1, tipomovimentacao=20, tipodedeficiencia=0, indtrabintermitente=0, indtrabparcial=0,
    salario="1500,00", indicadoraprendiz=0, tamestabjan=3, origemdainformacao=1, indicadordeforadoprazo=0,
)


def movement(source_file: str, line_no: int, **values) -> tuple:
    row = {"source_file": source_file, "line_no": line_no, **DEFAULTS, **values}
    return tuple(row[c] for c in COLUMNS)


def sample_rows() -> list[tuple]:
    """Hirings and dismissals over two file months, with a late line, an exclusion of an earlier
    hiring, a line delivered twice, an unknown sign, a null municipality, junk ages and pay, and a
    lock file."""
    mov1 = "caged/2020/01/CAGEDMOV202001.txt"
    mov2 = "caged/2020/02/CAGEDMOV202002.txt"
    late = "caged/2020/02/CAGEDFOR202002.txt"
    exc = "caged/2020/02/CAGEDEXC202002.txt"
    return [
        movement(mov1, 1),
        movement(mov1, 2, saldomovimentacao=-1, tipomovimentacao=31, municipio="520020"),
        movement(mov1, 3, municipio=None, idade="x", salario="1.234,56"),
        movement(mov1, 3, municipio=None, idade="x", salario="1.234,56"),
        movement(mov1, 4, saldomovimentacao=0, tipomovimentacao=11, horascontratuais="", salario=None),
        movement(mov2, 1, competenciamov=202002, subclasse="551080", idade=" 17"),
        movement(late, 1, competenciamov=202001, tipomovimentacao=10, horascontratuais="14,5"),
        movement(exc, 1),
        movement(exc, 2, competenciamov=202002, saldomovimentacao=None),
        movement("caged/2020/02/~CAGEDMOV202002.txt", 1),
    ]
