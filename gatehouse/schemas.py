"""Declared schemas of the warehouse tables; nothing is inferred."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


MONEY = DecimalType(18, 2)

DIM_PROGRAM = _s(
    ("program_id", LongType()), ("program_code", StringType()), ("program_name", StringType()),
    ("program_type", StringType()), ("duration_years", ShortType()), ("is_active", BooleanType()),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)
HOLIDAY = _s(("holiday_date", DateType()), ("holiday_name", StringType()), ("is_public", BooleanType()))
DIM_USER = _s(
    ("user_id", LongType()), ("external_ref", StringType()), ("full_name", StringType()),
    ("role", StringType()), ("email", StringType()), ("phone", StringType()),
    ("program_id", LongType()), ("joined_on", DateType()), ("is_active", BooleanType()),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)
PUNCH_RAW = _s(
    ("stg_id", LongType()), ("batch_id", StringType()), ("user_external_ref", StringType()),
    ("punch_at", TimestampNTZType()), ("device_id", StringType()), ("direction", StringType()),
    ("loaded_at", TimestampNTZType()),
)
IMPORT_LOG = _s(
    ("log_id", LongType()), ("batch_id", StringType()), ("operation", StringType()),
    ("source", StringType()), ("started_at", TimestampNTZType()), ("finished_at", TimestampNTZType()),
    ("status", StringType()), ("rows_affected", IntegerType()), ("error_message", StringType()),
    ("executed_by", StringType()),
)
SNAPSHOT_FEED = _s(
    ("feed_id", LongType()), ("received_at", TimestampNTZType()), ("source_system", StringType()),
    ("payload", StringType()),
)
FACT_INVOICE = _s(
    ("invoice_id", LongType()), ("user_id", LongType()), ("invoice_no", StringType()),
    ("invoice_date", DateType()), ("due_date", DateType()), ("amount", MONEY), ("balance", MONEY),
    ("status", StringType()), ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)
FACT_PAYMENT = _s(
    ("payment_id", LongType()), ("invoice_id", LongType()), ("paid_at", TimestampNTZType()),
    ("amount", MONEY), ("method", StringType()), ("reference_no", StringType()),
    ("created_at", TimestampNTZType()),
)

# Tables written by the jobs.
FACT_PUNCH = _s(
    ("user_id", LongType()), ("punch_at", TimestampNTZType()), ("device_id", StringType()),
    ("direction", StringType()), ("batch_id", StringType()), ("row_hash", StringType()),
    ("ingested_at", TimestampNTZType()), ("punch_date", DateType()),
)
REJECTED_PUNCH = _s(
    ("stg_id", LongType()), ("batch_id", StringType()), ("user_external_ref", StringType()),
    ("punch_at", TimestampNTZType()), ("device_id", StringType()), ("direction", StringType()),
    ("reason", StringType()), ("rejected_at", TimestampNTZType()),
)
STAGED_PAYMENT = StructType([StructField("batch_id", StringType(), True), *FACT_PAYMENT.fields])
STORED_PAYMENT = StructType([*FACT_PAYMENT.fields, StructField("batch_id", StringType(), True)])
REJECTED_PAYMENT = StructType([
    *STAGED_PAYMENT.fields, StructField("reason", StringType(), True), StructField("rejected_at", TimestampNTZType(), True),
])
DAILY_ATTENDANCE = _s(
    ("user_id", LongType()), ("first_in", TimestampNTZType()), ("last_out", TimestampNTZType()),
    ("duration_minutes", IntegerType()), ("status", StringType()), ("attendance_date", DateType()),
)
RUN_LOG_EVENTS = StructType(IMPORT_LOG.fields + [StructField("event_seq", IntegerType(), True)])
STUDENT_HISTORY = _s(
    ("student_sk", LongType()), ("external_ref", StringType()), ("full_name", StringType()),
    ("program_code", StringType()), ("section", StringType()), ("effective_from", DateType()),
    ("effective_to", DateType()), ("is_current", BooleanType()), ("version_no", IntegerType()),
    ("row_hash", StringType()),
)
ROW_AUDIT = _s(
    ("audit_id", LongType()), ("happened_at", TimestampNTZType()), ("happened_by", StringType()),
    ("table_schema", StringType()), ("table_name", StringType()), ("op", StringType()),
    ("pk_json", StringType()), ("before_json", StringType()), ("after_json", StringType()),
    ("host_name", StringType()), ("program_name", StringType()),
)

SOURCE_TABLES = {
    "dim_program": DIM_PROGRAM,
    "holiday": HOLIDAY,
    "dim_user": DIM_USER,
    "dim_user_prev": DIM_USER,
    "dim_program_prev": DIM_PROGRAM,
    "punch_raw": PUNCH_RAW,
    "import_log": IMPORT_LOG,
    "snapshot_feed": SNAPSHOT_FEED,
    "fact_invoice": FACT_INVOICE,
    "fact_payment": FACT_PAYMENT,
}
