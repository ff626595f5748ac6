"""Input table schemas, and the column groups and sentinel values shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The source data's sentinel for unknown values, and the placeholder used to fill missing strings.
UNKNOWN = "-unknown-"
MISSING_STRING_PLACEHOLDER = "-NONE-"

LABEL = "country_destination"
ROW_NO = "row_no"


def _build_schema(**column_types) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in column_types.items()]
    )


USER_SCHEMA = _build_schema(
    id=StringType,
    date_account_created=DateType,
    timestamp_first_active=LongType,
    date_first_booking=DateType,
    gender=StringType,
    age=DoubleType,
    signup_method=StringType,
    signup_flow=IntegerType,
    language=StringType,
    affiliate_channel=StringType,
    affiliate_provider=StringType,
    first_affiliate_tracked=StringType,
    signup_app=StringType,
    first_device_type=StringType,
    first_browser=StringType,
    country_destination=StringType,
)
LOG_SCHEMA = _build_schema(
    user_id=StringType,
    action=StringType,
    action_type=StringType,
    action_detail=StringType,
    device_type=StringType,
    secs_elapsed=DoubleType,
)
FILE_LINES_SCHEMA = _build_schema(
    file_name=StringType, line_no=LongType, line_text=StringType
)

_ROW_NO_FIELD = StructField(ROW_NO, LongType())
TABLE_SCHEMAS = {
    "train_users": StructType([*USER_SCHEMA, _ROW_NO_FIELD]),
    "test_users": StructType(
        [*(field for field in USER_SCHEMA if field.name != LABEL), _ROW_NO_FIELD]
    ),
    "session_log": StructType([_ROW_NO_FIELD, *LOG_SCHEMA]),
    "user_csv_lines": FILE_LINES_SCHEMA,
    "session_csv_lines": FILE_LINES_SCHEMA,
    "age_gender_buckets": _build_schema(
        age_bucket=StringType,
        country_destination=StringType,
        gender=StringType,
        population_in_thousands=DoubleType,
        year=DoubleType,
    ),
    "embeddings": _build_schema(
        vec_id=LongType, embedding=lambda: ArrayType(DoubleType()), label=IntegerType
    ),
}

USER_FIELDS = tuple(USER_SCHEMA.names)
# User attributes available before any booking. The first booking date is excluded because it leaks the label.
USER_ATTRIBUTES = tuple(
    name for name in USER_FIELDS if name not in ("id", "date_first_booking", LABEL)
)
USER_STRING_COLUMNS = tuple(
    name for name in USER_ATTRIBUTES if USER_SCHEMA[name].dataType == StringType()
)
USER_CATEGORICAL_COLUMNS = tuple(
    name for name in USER_ATTRIBUTES if name in (*USER_STRING_COLUMNS, "signup_flow")
)
LOG_CATEGORICAL_COLUMNS = ("action", "action_type", "action_detail", "device_type")
