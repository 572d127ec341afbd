"""Names and constants of the literacy indicator.

Values here must match the published semantics of the source data: codes, labels,
cutoffs and the wording of rejection reasons are part of the output.
"""

# Score at or above which a student counts as literate (inclusive).
LITERACY_CUTOFF = 743.0

# Dictionary labels of the two public school networks; "5" is their pre-aggregated code.
PUBLIC_NETWORK_LABELS = ("Estadual", "Municipal")
PUBLIC_NETWORK_CODE = "5"

# Provenance of indicator series rows.
ORIGIN_OFFICIAL = "oficial_inep"
ORIGIN_STREAM = "estimativa_streaming"

# Year the streaming estimate stands for.
ESTIMATE_YEAR = 2025

# Quarantine rules for student microdata, in the order they are checked.
REASON_PRESENT_NO_SCORE = "presente_sem_nota"
REASON_ABSENT_WITH_SCORE = "ausente_com_nota"

# Event contract v1: required fields, in the order they are written to bronze.
EVENT_FIELDS = (
    "id_evento", "schema_version", "event_time", "id_municipio",
    "rede", "id_aluno", "proficiencia", "peso_aluno",
)
EVENT_STRING_FIELDS = ("id_evento", "event_time", "id_municipio", "rede", "id_aluno")
EVENT_SCHEMA_VERSION = 1
# Text fields that later versions of the contract require besides those of version 1.
EVENT_ADDED_FIELDS = {2: ("serie",)}

# Dead-letter reasons of the event contract (wording is part of the output).
REASON_INVALID_JSON = "JSON invalido"
REASON_NOT_OBJECT = "payload nao e um objeto JSON"
REASON_MISSING_FIELDS = "campos ausentes: "
REASON_UNKNOWN_VERSION = "schema_version desconhecida: "
REASON_SCORE_NOT_NUMBER = "proficiencia nao numerica"
REASON_WEIGHT_NOT_NUMBER = "peso_aluno nao numerico"
REASON_FIELD_NOT_TEXT = "campos nao textuais: "
REASON_UNSET = "(sem motivo)"

# Lineage value stamped on events appended by the stream consumer.
EVENT_SOURCE = "stream:eventos-resultado-aluno"

# Source tables loaded by the batch ingestion, in load order.
BATCH_TABLES = (
    "uf", "municipio", "meta_alfabetizacao_brasil", "meta_alfabetizacao_uf",
    "meta_alfabetizacao_municipio", "dicionario", "alunos", "diretorio_municipio",
)
MESSAGES_TABLE = "mensagens_resultado_aluno"
EVENT_LOG_TABLE = "eventos_resultado_aluno"
ALL_SOURCE_TABLES = BATCH_TABLES + (MESSAGES_TABLE,)

# Wide target columns are found by this name pattern; the group is the target year.
TARGET_COLUMN_PATTERN = r"^meta_alfabetizacao_(\d{4})$"

# Snapshot partition column of bronze, silver and gold tables.
SNAPSHOT_COLUMN = {"bronze": "data_ingestao", "silver": "data_processamento",
                   "quarentena": "data_processamento", "gold": "data_processamento"}
EVENT_LOG_PARTITION = "data_processamento"
