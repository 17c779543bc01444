"""The Brazilian state lookup: 27 codes, their names and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martcraft.sources.schemas import BR_STATES

# The 27 Brazilian federative units: code, name, region.
BRAZILIAN_STATES = (
    ("AC", "Acre", "Norte"),
    ("AL", "Alagoas", "Nordeste"),
    ("AM", "Amazonas", "Norte"),
    ("AP", "Amapá", "Norte"),
    ("BA", "Bahia", "Nordeste"),
    ("CE", "Ceará", "Nordeste"),
    ("DF", "Distrito Federal", "Centro-Oeste"),
    ("ES", "Espírito Santo", "Sudeste"),
    ("GO", "Goiás", "Centro-Oeste"),
    ("MA", "Maranhão", "Nordeste"),
    ("MG", "Minas Gerais", "Sudeste"),
    ("MS", "Mato Grosso do Sul", "Centro-Oeste"),
    ("MT", "Mato Grosso", "Centro-Oeste"),
    ("PA", "Pará", "Norte"),
    ("PB", "Paraíba", "Nordeste"),
    ("PE", "Pernambuco", "Nordeste"),
    ("PI", "Piauí", "Nordeste"),
    ("PR", "Paraná", "Sul"),
    ("RJ", "Rio de Janeiro", "Sudeste"),
    ("RN", "Rio Grande do Norte", "Nordeste"),
    ("RO", "Rondônia", "Norte"),
    ("RR", "Roraima", "Norte"),
    ("RS", "Rio Grande do Sul", "Sul"),
    ("SC", "Santa Catarina", "Sul"),
    ("SE", "Sergipe", "Nordeste"),
    ("SP", "São Paulo", "Sudeste"),
    ("TO", "Tocantins", "Norte"),
)


def state_lookup(spark: SparkSession) -> DataFrame:
    """The state lookup as an inline relation, for sessions without the table."""
    return spark.createDataFrame(list(BRAZILIAN_STATES), BR_STATES)
