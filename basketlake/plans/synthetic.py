"""Synthetic customer rows for test environments, generated on the executors.

Every field is a pure function of (seed, row id, field name): a hash picks an entry
from a short word list or a number range, so the output does not depend on how the
rows are partitioned, and no Python runs per row. The tax id (CPF) carries valid
check digits. All values are invented.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Invented values for the generator's fields.
FIRST_NAMES = ["Ana", "Bruno", "Carla", "Daniel", "Eduarda", "Felipe", "Gabriela", "Henrique",
               "Isabela", "João", "Larissa", "Marcos", "Natália", "Otávio", "Paula", "Rafael",
               "Sofia", "Thiago", "Vanessa", "Yuri"]
SURNAMES = ["Almeida", "Barbosa", "Cardoso", "Costa", "Ferreira", "Gomes", "Lima", "Martins",
            "Oliveira", "Pereira", "Ribeiro", "Rocha", "Santos", "Silva", "Souza"]
CITIES = [("São Paulo", "SP"), ("Rio de Janeiro", "RJ"), ("Belo Horizonte", "MG"),
          ("Salvador", "BA"), ("Curitiba", "PR"), ("Porto Alegre", "RS"), ("Recife", "PE"),
          ("Fortaleza", "CE"), ("Manaus", "AM"), ("Goiânia", "GO"), ("Belém", "PA"),
          ("Florianópolis", "SC")]
STREETS = ["Rua das Flores", "Avenida Paulista", "Rua XV de Novembro", "Avenida Brasil",
           "Rua da Consolação", "Rua Augusta", "Avenida Atlântica", "Rua do Comércio"]
JOBS = ["Analista de dados", "Engenheiro civil", "Professora", "Enfermeiro", "Advogada",
        "Contador", "Designer", "Médica", "Vendedor", "Arquiteta"]
COMPANY_SUFFIXES = ["Ltda", "S.A.", "e Filhos", "Comércio", "Tecnologia"]
EMAIL_DOMAINS = ["exemplo.com.br", "correio.net", "mail.test"]

_ACCENTED = "áàâãéêíóôõúçÁÀÂÃÉÊÍÓÔÕÚÇ"
_PLAIN = "aaaaeeiooooucAAAAEEIOOOUC"


def _pick(seed: int, field: str, size: int) -> Column:
    """A number in [0, size) from the row id, the seed and the field name."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(size)).cast("int")


def _choice(seed: int, field: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), _pick(seed, field, len(values)) + 1)


def _ascii_lower(c: Column) -> Column:
    return F.lower(F.translate(F.regexp_replace(c, " ", ""), _ACCENTED, _PLAIN))


def _cpf(seed: int) -> Column:
    """Nine hashed digits and the two check digits, formatted ddd.ddd.ddd-dd."""
    d = [_pick(seed, f"cpf{i}", 10) for i in range(9)]
    r1 = F.pmod(sum(d[i] * (10 - i) for i in range(9)), F.lit(11))
    v1 = F.when(r1 < 2, 0).otherwise(11 - r1)
    r2 = F.pmod(sum(d[i] * (11 - i) for i in range(9)) + v1 * 2, F.lit(11))
    v2 = F.when(r2 < 2, 0).otherwise(11 - r2)
    digits = [x.cast("string") for x in d + [v1, v2]]
    return F.concat(*digits[0:3], F.lit("."), *digits[3:6], F.lit("."), *digits[6:9],
                    F.lit("-"), *digits[9:11])


def synthetic_customers(spark: SparkSession, n: int, seed: int, as_of: dt.date | str,
                        partitions: int | None = None) -> DataFrame:
    """``n`` invented Brazilian-style customers with a load date of ``as_of``,
    generated over ``partitions`` tasks (Spark's default parallelism if not given)."""
    as_of = F.lit(as_of).cast("date")
    first = _choice(seed, "first", FIRST_NAMES)
    last = _choice(seed, "last", SURNAMES)
    city_ix = _pick(seed, "city", len(CITIES)) + 1
    cities = F.array(*[F.lit(c) for c, _ in CITIES])
    states = F.array(*[F.lit(s) for _, s in CITIES])
    company = F.concat_ws(" ", _choice(seed, "company", SURNAMES),
                          _choice(seed, "suffix", COMPANY_SUFFIXES))
    age_days = 18 * 366 + _pick(seed, "birth", (70 - 18) * 365)
    rows = spark.range(0, n, 1, partitions).select(
        F.col("id"), first.alias("first"), last.alias("last"), company.alias("company"))
    return rows.select(
        F.concat_ws(" ", "first", "last").alias("name"),
        F.concat(_ascii_lower(F.col("first")), F.lit("."), _ascii_lower(F.col("last")),
                 F.col("id").cast("string"), F.lit("@"),
                 _choice(seed, "domain", EMAIL_DOMAINS)).alias("email"),
        _cpf(seed).alias("cpf"),
        F.date_sub(as_of, age_days).alias("birth_date"),
        F.format_string("%s, %d", _choice(seed, "street", STREETS),
                        _pick(seed, "number", 2000) + 1).alias("address"),
        F.element_at(cities, city_ix).alias("city"),
        F.element_at(states, city_ix).alias("state"),
        _choice(seed, "job", JOBS).alias("job"),
        F.col("company"),
        F.concat(F.lit("contato@"), _ascii_lower(F.col("company")), F.lit(".com.br"))
         .alias("company_email"),
        as_of.alias("load_date"))
