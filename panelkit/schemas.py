"""Declared schemas of the input tables.

Inputs are read with these schemas rather than inferred ones, so a changed
upstream type fails loudly at the scan instead of drifting through the plan.
"""

from pyspark.sql import types as T

LOG_TASKS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("schedule", T.StringType()),
    T.StructField("owner_group", T.StringType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RUN_LOG = T.StructType([
    T.StructField("log_id", T.StringType()),
    T.StructField("log_task_id", T.LongType()),
    T.StructField("status_flag", T.IntegerType()),
    T.StructField("log_msg", T.StringType()),
    T.StructField("log_dt_time", T.TimestampNTZType()),
])

RUN_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("log_id", T.StringType()),
    T.StructField("log_task_id", T.LongType()),
    T.StructField("status_flag", T.IntegerType()),
    T.StructField("log_msg", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

TASK_PREREQUISITES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("prereq_task_id", T.LongType()),
    T.StructField("allowed_status", T.ArrayType(T.IntegerType())),
])

GATE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("ref_date", T.StringType()),
    T.StructField("include_weekend", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])

PARTICIPANT_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("panel_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("query", T.StringType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "log_tasks": LOG_TASKS,
    "run_log": RUN_LOG,
    "run_updates": RUN_UPDATES,
    "task_prerequisites": TASK_PREREQUISITES,
    "gate_requests": GATE_REQUESTS,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "participant_pages": PARTICIPANT_PAGES,
}

# The participant table the import loads, in its column order.
SNAPSHOT = T.StructType([
    T.StructField("import_date", T.DateType()),
    T.StructField("id", T.LongType()),
    T.StructField("tags", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("profile_url", T.StringType()),
])
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

# A page body as the API sends it: an object whose ``participants`` member
# holds the records.  The member is kept as raw JSON text here and parsed in a
# second step so that a malformed body and a malformed member can be told apart.
RECORDS = "array<map<string,string>>"
LINKS = "struct<configuration_parameters: string>"
PARAMETERS = "array<map<string,string>>"
DEVICES = "array<struct<id: bigint, type: string, os: string>>"
