"""Constants for the statistics service's paginated JSON API and the client's retry policy."""

METADATA_ENDPOINT = "getMetaInfo"
DATA_ENDPOINT = "getStatsData"
FIRST_POSITION = 1

# Maps each cell column to its JSON key.
CELL_FIELDS = {
    "tab_code": "@tab",
    "area_code": "@area",
    "category_code": "@cat01",
    "time_code": "@time",
    "value_raw": "$",
    "unit": "@unit",
}

# Maps each code column to the request parameter that filters on it.
CODE_PARAMETERS = {
    "tab_code": "cdTab",
    "category_code": "cdCat01",
    "area_code": "cdArea",
    "time_code": "cdTime",
}

# Names of monthly time members contain the character for "month".
MONTH_SUFFIX = "月"

# Response classifications.
OK = "ok"
RETRYABLE = "retryable"
FATAL = "fatal"

# HTTP status codes for success and transient failures.
HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
HTTP_SERVER_ERRORS = range(500, 600)

# Response body status codes for success (1 means no matching data) and transient failures.
STATUS_NO_DATA = 1
OK_STATUSES = (0, STATUS_NO_DATA, 2)
RETRYABLE_STATUSES = (200, 201, 202, 203, 299)

# Seconds to wait before each retry.
RETRY_BACKOFF_SECONDS = (1, 2, 4, 8)
MAX_ATTEMPTS = len(RETRY_BACKOFF_SECONDS) + 1
TIMEOUT_SECONDS = 30
