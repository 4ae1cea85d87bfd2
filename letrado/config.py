"""Constants of the literacy indicators and the shape of the source tables."""

from __future__ import annotations

# Assessment years the lake is built for.
YEARS: tuple[int, ...] = (2023, 2024)

# A pupil is literate when the Portuguese score reaches this cutoff.
LITERACY_CUTOFF = 743.0

# A municipal network is at risk when its literacy rate is strictly below this.
RISK_THRESHOLD = 50.0

# Targets run up to this year; required growth is spread over the years left.
TARGET_HORIZON = 2030

# Years that carry one target column each in the target tables.
TARGET_YEARS: tuple[int, ...] = tuple(range(2024, TARGET_HORIZON + 1))

# Network codes of the pupil microdata, from the assessment's data dictionary.
PUPIL_NETWORKS = {1: "Federal", 2: "Estadual", 3: "Municipal", 4: "Privada"}

# Network codes of the official municipal and state results (0 is invalid).
OFFICIAL_NETWORKS = {2: "Estadual", 3: "Municipal", 5: "Pública"}

INVALID_OFFICIAL_NETWORK = 0
PRIVATE_NETWORK = "Privada"
PUBLIC_NETWORK = "Pública"
PUBLIC_MEMBERS: tuple[str, ...] = ("Estadual", "Municipal")

# Standard names of the pupil columns; the remaining ones are only lower-cased.
PUPIL_RENAMES = {
    "NU_ANO_AVALIACAO": "ano",
    "SG_UF": "sigla_uf",
    "CO_MUNICIPIO": "id_municipio",
    "TP_DEPENDENCIA": "rede",
    "TP_SERIE": "serie",
}

# The six raw batch tables and the column that holds their assessment year.
RAW_YEAR_COLUMNS = {
    "alunos": "NU_ANO_AVALIACAO",
    "uf": "ano",
    "municipio": "ano",
    "meta_alfabetizacao_municipio": "ano",
    "meta_alfabetizacao_uf": "ano",
    "meta_alfabetizacao_brasil": "ano",
}

# Conventional keys of the cleaned tables (reported on, never enforced).
SILVER_KEYS = {
    "alunos": ("id_aluno", "ano"),
    "uf": ("sigla_uf", "rede", "ano"),
    "municipio": ("id_municipio", "rede", "ano"),
    "meta_alfabetizacao_brasil": ("rede", "ano"),
    "meta_alfabetizacao_uf": ("sigla_uf", "rede", "ano"),
    "meta_alfabetizacao_municipio": ("id_municipio", "rede", "ano"),
}

# Official figures attached to every pupil row in the integrated table.
MUNICIPAL_FIGURES = {
    "taxa_alfabetizacao": "mun_taxa_alfabetizacao",
    "media_portugues": "mun_media_portugues",
}

# Fields of one assessment event, in the order the producer sends them.
EVENT_FIELDS: tuple[str, ...] = (
    "NU_ANO_AVALIACAO",
    "SG_UF",
    "CO_MUNICIPIO",
    "ID_ALUNO",
    "ID_ESCOLA",
    "VL_PROFICIENCIA_LP",
    "IN_ALFABETIZADO",
)
EVENT_INTEGER_FIELDS: tuple[str, ...] = (
    "NU_ANO_AVALIACAO",
    "CO_MUNICIPIO",
    "ID_ALUNO",
    "ID_ESCOLA",
    "IN_ALFABETIZADO",
)
EVENT_SCORE_RANGE = (400.0, 950.0)

# Text read as a missing value in raw CSV exports.
CSV_NULL_TOKENS: tuple[str, ...] = ("NA", "N/A", "NULL", "NaN", "")
