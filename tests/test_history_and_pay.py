"""The stored ledger history and the adjusted pay gap, on rows made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest

from observa.plans.labor import labor_ledger
from observa.plans.ledger_history import add_delivery, restored_ledger, stored_history
from observa.plans.pay_gap import pay_gap_adjusted
from tests.movement_rows import MOVEMENT_SCHEMA, movement

FILE, EXCLUSIONS = "caged/2020/01/CAGEDMOV202001.txt", "caged/2020/01/CAGEDEXC202001.txt"
DAYS = [dt.date(2020, month, 1) for month in (1, 2, 3, 4)]


def test_history_restores_every_delivery(spark, tmp_path):
    deliveries = [
        [movement(FILE, 1), movement(FILE, 2), movement(FILE, 3, idade=None), movement(FILE, 3, idade=None)],
        [movement(FILE, 1), movement(FILE, 3, idade=""), movement(EXCLUSIONS, 1)],
        [movement(FILE, 1), movement(FILE, 2), movement(FILE, 3, idade=""), movement(EXCLUSIONS, 1, saldomovimentacao=-1)],
        [movement("caged/~CAGEDMOV202001.txt", 1)],
    ]
    frames, store = [spark.createDataFrame(rows, MOVEMENT_SCHEMA) for rows in deliveries], str(tmp_path / "store")
    for day, frame in zip(DAYS, frames):
        assert add_delivery(spark, store, day, frame)
    found = {(r.source_file, r.line_no, r.valido_de): r.valido_ate for r in stored_history(spark, store).collect()}
    a, b, c, d = DAYS
    assert found == {
        (FILE, 1, a): d, (FILE, 2, a): b, (FILE, 2, c): d, (FILE, 3, a): b, (FILE, 3, b): d,
        (EXCLUSIONS, 1, b): c, (EXCLUSIONS, 1, c): d,
    }
    assert not add_delivery(spark, store, b, frames[0])
    assert stored_history(spark, store).count() == len(found)
    for day, frame in zip(DAYS, frames):
        assert sorted(map(repr, restored_ledger(spark, store, day).collect())) == sorted(map(repr, labor_ledger(frame).collect()))
    with pytest.raises(ValueError, match="older"):
        add_delivery(spark, store, dt.date(2020, 1, 15), frames[0])


def test_pay_gap_equals_a_plain_fit(spark):
    random = np.random.default_rng(7)
    rows, design, pay = [], [], []
    for line in range(400):
        year, job, town, school, woman = (int(random.integers(n)) for n in (3, 6, 5, 3, 2))
        woman = int(woman and (year < 2))  # the last year has no women
        amount = round(1000 * math.exp(0.1 * job + 0.05 * town - 0.2 * woman - 0.1 * woman * year + random.normal() * 0.1), 2)
        rows.append(movement(FILE, line, competenciamov=202001 + 100 * year, cbo2002ocupacao=f"job {job}", municipio=str(town), graudeinstrucao=school,
                             sexo=3 if woman else 1, salario=f"{amount:.2f}".replace(".", ",")))
        effects = [np.eye(n)[k] for n, k in ((3, year), (6, job), (5, town), (3, school))]
        design.append(np.concatenate([*effects, np.eye(3)[year] * woman]))
        pay.append((year, woman, math.log(amount)))
    odd = [
        movement(FILE, 900, salario="0,00"), movement(FILE, 901, salario=None), movement(FILE, 902, municipio=None), movement(FILE, 903, sexo=9),
        movement(FILE, 904, idade="?"), movement(FILE, 905, tipomovimentacao=31), movement(FILE, 906, salario="9,00"), movement(EXCLUSIONS, 1, salario="9,00"), rows[0],
    ]
    found = {r.ano: r for r in pay_gap_adjusted(spark.createDataFrame(rows + odd, MOVEMENT_SCHEMA)).collect()}
    fit = np.linalg.lstsq(np.array(design), np.array([p for *_, p in pay]), rcond=None)[0][-3:]
    assert sorted(found) == [2020, 2021, 2022]
    for year in range(3):
        row, here = found[2020 + year], [(w, p) for y, w, p in pay if y == year]
        women, men = ([p for w, p in here if w == k] for k in (1, 0))
        assert (row.linhas, row.mulheres) == (len(here), len(women))
        if women:
            assert row.razao == pytest.approx(math.exp(np.mean(women) - np.mean(men)))
            assert row.razao_ajustada == pytest.approx(math.exp(fit[year]), rel=1e-5)
        else:
            assert row.razao is None and row.razao_ajustada is None


def test_pay_gap_of_an_empty_table(spark):
    assert pay_gap_adjusted(spark.createDataFrame([], MOVEMENT_SCHEMA)).collect() == []
