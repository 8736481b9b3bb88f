"""Pay of women and men at hiring, as it is and between people alike.

The logarithm of pay is explained by one least-squares fit over all hirings: an effect per year,
occupation, municipality, schooling and age band, and one for women in each year. Spark reduces the lines
to the sums that the fit needs: how often two effects meet, and the pay under each. Their number depends
on the official code lists alone, not on the number of lines, so the equations are solved in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from observa import domain
from observa.functions import band, decimal_comma, whole_number, year_of_month
from observa.plans.labor import net_movements
from observa.session import ensure_checkpoint_dir

MAN, WOMAN = 1, 3
TRAITS = ("ano", "cbo2002ocupacao", "municipio", "graudeinstrucao", "faixa_idade")


def _effect(name: str, value: str):
    return F.xxhash64(F.lit(name), F.col(value).cast("string"))


def fitted_effects(a: np.ndarray, b: np.ndarray, lines: np.ndarray, total: np.ndarray, precision: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """Effects and their least-squares values, by conjugate gradients.

    ``lines`` counts the lines under both effects ``a`` and ``b``, each pair given once. Where ``a`` is
    ``b``, ``total`` is the sum to explain. What the lines leave open gets some value that fits.
    """
    names, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = places[: len(a)], places[len(a):]
    own, size = i == j, len(names)
    right, scale = np.zeros(size), np.ones(size)
    right[i[own]], scale[i[own]] = total[own], np.sqrt(lines[own])
    i, j = i[~own], j[~own]
    weight = lines[~own] / (scale[i] * scale[j])
    left = right / scale
    found, step, size_before, enough = np.zeros(size), left.copy(), left @ left, precision**2 * (left @ left)
    for _ in range(10 * size):
        if size_before <= enough:
            break
        image = step + np.bincount(i, weight * step[j], size) + np.bincount(j, weight * step[i], size)
        length = size_before / (step @ image)
        found += length * step
        left -= length * image
        size_now = left @ left
        step = left + size_now / size_before * step
        size_before = size_now
    return names, found / scale


def pay_gap_adjusted(movements: DataFrame) -> DataFrame:
    """Per year: hirings, those of women, and women's pay divided by men's, as it is (``razao``, of geometric
    means) and between people alike (``razao_ajustada``).

    Counts hirings that no exclusion cancels, with pay above 0 and all traits known. A year without women or
    without men has no ``razao``; one without women has no ``razao_ajustada`` either.
    """
    spark = movements.sparkSession
    ensure_checkpoint_dir(spark)
    # An exclusion equals the line it cancels, so lines can be chosen by their codes first.
    chosen = F.col("tipomovimentacao").isin(*domain.ADMISSION_CODES) & F.col("sexo").isin(MAN, WOMAN)
    known = net_movements(movements.where(chosen)).withColumns({
        "ano": year_of_month("competenciamov"),
        "faixa_idade": band(whole_number("idade"), domain.AGE_BANDS),
        "pay": decimal_comma("salario", "decimal(18,2)"),
    }).where("pay > 0").dropna(subset=list(TRAITS))
    alike = known.groupBy(*TRAITS, (F.col("sexo") == WOMAN).alias("woman")).agg(F.count("*").alias("lines"), F.sum(F.log(F.col("pay").cast("double"))).alias("total")).checkpoint()

    effects = F.array_compact(F.array(*[_effect(t, t) for t in TRAITS], F.when(F.col("woman"), _effect("woman", "ano"))))
    met = alike.select("lines", "total", effects.alias("effects")).select("*", F.explode("effects").alias("a")).select("lines", "total", "a", F.explode("effects").alias("b"))
    sums = met.where("a <= b").groupBy("a", "b").agg(F.sum("lines").alias("lines"), F.sum("total").alias("total")).toArrow()
    names, values = fitted_effects(*(sums[c].to_numpy() for c in ("a", "b", "lines", "total")))
    fitted = spark.createDataFrame(list(zip(names.tolist(), values.tolist())), "effect long, value double")

    women, men = F.col("woman"), ~F.col("woman")
    mean = {who: F.sum(F.when(is_one, F.col("total"))) / F.sum(F.when(is_one, F.col("lines"))) for who, is_one in (("women", women), ("men", men))}
    years = alike.groupBy("ano").agg(
        F.sum("lines").alias("linhas"),
        F.coalesce(F.sum(F.when(women, F.col("lines"))), F.lit(0)).alias("mulheres"),
        F.exp(mean["women"] - mean["men"]).alias("razao"),
    )
    return years.withColumn("effect", _effect("woman", "ano")).join(fitted, "effect", "left").select("ano", "linhas", "mulheres", "razao", F.exp("value").alias("razao_ajustada"))
