"""DuckDB SQL stating what the store queries return, used to test them.

Each constant is plain SQL over views named after the store tables.  Constants ending in
``_CTE`` are reusable ``WITH`` parts: the request and approval logs of a first run on an empty
archive, with stored times unshifted.
"""

# Finished, named requests as flat log rows.
FINISHED_REQUESTS = """
WITH named AS (
    SELECT DISTINCT ObjectKey FROM value_string WHERE AttributeKey = 66
), req AS (
    SELECT o.ObjectKey, o.ObjectID FROM objects o
    WHERE o.ObjectTypeKey = 26 AND o.ObjectKey IN (SELECT ObjectKey FROM named)
), strs AS (
    SELECT v.ObjectKey, a.Name, v.ValueString AS v
    FROM value_string v JOIN attribute_defs a ON a.Key = v.AttributeKey
    WHERE v.ObjectKey IN (SELECT ObjectKey FROM req)
), names AS (
    SELECT ObjectKey, max(ValueString) AS dname FROM value_string WHERE AttributeKey = 66 GROUP BY ObjectKey
), refs AS (
    SELECT v.ObjectKey, a.Name, o.ObjectID, n.dname
    FROM value_reference v
    JOIN attribute_defs a ON a.Key = v.AttributeKey
    JOIN objects o ON o.ObjectKey = v.ValueReference
    LEFT JOIN names n ON n.ObjectKey = v.ValueReference
    WHERE v.ObjectKey IN (SELECT ObjectKey FROM req)
), times AS (
    SELECT v.ObjectKey, a.Name, date_trunc('minute', v.ValueDateTime) AS t
    FROM value_datetime v JOIN attribute_defs a ON a.Key = v.AttributeKey
    WHERE v.ObjectKey IN (SELECT ObjectKey FROM req)
), s AS (
    SELECT ObjectKey,
        max(CASE WHEN Name = 'Operation' THEN v END) AS Operation,
        max(CASE WHEN Name = 'TargetObjectType' THEN v END) AS TargetObjectType,
        max(CASE WHEN Name = 'RequestStatus' THEN v END) AS RequestStatus,
        bool_or(Name = 'RequestStatus'
                AND lower(rtrim(v)) IN ('completed', 'failed', 'denied', 'postprocessingerror')) AS final
    FROM strs GROUP BY ObjectKey
), r AS (
    SELECT ObjectKey,
        max(CASE WHEN Name = 'Creator' THEN ObjectID END) AS Requestor,
        max(CASE WHEN Name = 'Creator' THEN dname END) AS RequestorName,
        max(CASE WHEN Name = 'Target' THEN ObjectID END) AS Target,
        max(CASE WHEN Name = 'Target' THEN dname END) AS TargetName
    FROM refs GROUP BY ObjectKey
), t AS (
    SELECT ObjectKey, max(CASE WHEN Name = 'CreatedTime' THEN t END) AS RequestTime FROM times GROUP BY ObjectKey
)
SELECT req.ObjectKey, r.Requestor, r.RequestorName, t.RequestTime, s.Operation, r.Target, r.TargetName,
       s.TargetObjectType, s.RequestStatus, req.ObjectID
FROM req JOIN s ON s.ObjectKey = req.ObjectKey
LEFT JOIN r ON r.ObjectKey = req.ObjectKey
LEFT JOIN t ON t.ObjectKey = req.ObjectKey
WHERE s.final
"""

# Approval responses with approver, time, decision, reason and linked request.
APPROVAL_RESPONSES = """
WITH named AS (
    SELECT DISTINCT ObjectKey FROM value_string WHERE AttributeKey = 66
), staged AS (
    SELECT ObjectKey FROM objects
    WHERE ObjectTypeKey IN (2, 3) AND ObjectKey IN (SELECT ObjectKey FROM named)
), attrs AS (
    SELECT Key, Name FROM attribute_defs
), responses AS (
    SELECT DISTINCT v.ObjectKey FROM value_string v JOIN attrs a ON a.Key = v.AttributeKey
    WHERE a.Name = 'ObjectType' AND lower(rtrim(v.ValueString)) = 'approvalresponse'
      AND v.ObjectKey IN (SELECT ObjectKey FROM staged)
), names AS (
    SELECT ObjectKey, max(ValueString) AS dname FROM value_string WHERE AttributeKey = 66 GROUP BY ObjectKey
), creators AS (
    SELECT v.ObjectKey, max(o.ObjectID) AS Approver, max(n.dname) AS ApproverName
    FROM value_reference v JOIN attrs a ON a.Key = v.AttributeKey
    JOIN objects o ON o.ObjectKey = v.ValueReference
    LEFT JOIN names n ON n.ObjectKey = v.ValueReference
    WHERE a.Name = 'Creator' GROUP BY v.ObjectKey
), times AS (
    SELECT v.ObjectKey, max(date_trunc('minute', v.ValueDateTime)) AS ApprovalTime
    FROM value_datetime v JOIN attrs a ON a.Key = v.AttributeKey
    WHERE a.Name = 'CreatedTime' GROUP BY v.ObjectKey
), decisions AS (
    SELECT v.ObjectKey, max(v.ValueString) AS Decision
    FROM value_string v JOIN attrs a ON a.Key = v.AttributeKey
    WHERE a.Name = 'Decision' GROUP BY v.ObjectKey
), reasons AS (
    SELECT v.ObjectKey, max(v.ValueText) AS Reason
    FROM value_text v JOIN attrs a ON a.Key = v.AttributeKey
    WHERE a.Name = 'Reason' GROUP BY v.ObjectKey
), approval_of AS (
    SELECT DISTINCT v.ObjectKey, v.ValueReference AS approval
    FROM value_reference v JOIN attrs a ON a.Key = v.AttributeKey
    WHERE a.Name = 'Approval' AND v.ObjectKey IN (SELECT ObjectKey FROM staged)
), request_of AS (
    SELECT v.ObjectKey AS approval, max(v.ValueReference) AS request
    FROM value_reference v JOIN attrs a ON a.Key = v.AttributeKey
    WHERE a.Name = 'Request' AND v.ObjectKey IN (SELECT ObjectKey FROM staged)
    GROUP BY v.ObjectKey
), links AS (
    SELECT p.ObjectKey, max(q.request) AS Request
    FROM approval_of p JOIN request_of q ON q.approval = p.approval GROUP BY p.ObjectKey
)
SELECT r.ObjectKey, c.Approver, c.ApproverName, t.ApprovalTime, l.Request, d.Decision, x.Reason
FROM responses r
LEFT JOIN creators c ON c.ObjectKey = r.ObjectKey
LEFT JOIN times t ON t.ObjectKey = r.ObjectKey
LEFT JOIN links l ON l.ObjectKey = r.ObjectKey
LEFT JOIN decisions d ON d.ObjectKey = r.ObjectKey
LEFT JOIN reasons x ON x.ObjectKey = r.ObjectKey
"""

LOGS_CTE = f"""
requests_log AS ({FINISHED_REQUESTS}),
approvals_log AS ({APPROVAL_RESPONSES})
"""

# Objects of types 2 and 3.
OBJECTS_OF_TYPE = """
SELECT ObjectKey, ObjectTypeKey, ObjectID FROM objects WHERE ObjectTypeKey IN (2, 3)
"""

# Requests, approvals and responses with their count of display-name rows.
NAMED_OBJECTS = """
SELECT o.ObjectKey, o.ObjectTypeKey, n.name_rows
FROM objects o
JOIN (SELECT ObjectKey, count(*) AS name_rows FROM value_string WHERE AttributeKey = 66 GROUP BY ObjectKey) n
  ON n.ObjectKey = o.ObjectKey
WHERE o.ObjectTypeKey IN (26, 2, 3)
"""


def _staged(types: str) -> str:
    return f"""staged AS (
    SELECT ObjectKey FROM objects
    WHERE ObjectTypeKey IN ({types})
      AND ObjectKey IN (SELECT ObjectKey FROM value_string WHERE AttributeKey = 66)
)"""


STAGED_REQUESTS_CTE = _staged("26")
STAGED_APPROVALS_CTE = _staged("2, 3")

# One marker row per named request.
REQUEST_MARKERS = f"""
WITH {STAGED_REQUESTS_CTE}
SELECT ObjectKey, 'ObjectKey' AS Attribute, CAST(ObjectKey AS VARCHAR) AS Value FROM staged
"""


def _typed(table: str, value: str, staged_cte: str) -> str:
    return f"""
WITH {staged_cte}
SELECT v.ObjectKey, a.Name AS Attribute, {value} AS Value
FROM {table} v JOIN attribute_defs a ON a.Key = v.AttributeKey
WHERE v.ObjectKey IN (SELECT ObjectKey FROM staged)
"""


# Typed values of named requests (or approvals) as text rows.
REQUEST_BOOLEANS = _typed(
    "value_boolean", "CASE WHEN v.ValueBoolean THEN '1' WHEN NOT v.ValueBoolean THEN '0' END", STAGED_REQUESTS_CTE
)
REQUEST_DATETIMES = _typed(
    "value_datetime", "strftime(date_trunc('minute', v.ValueDateTime), '%Y-%m-%d %H:%M:%S')", STAGED_REQUESTS_CTE
)
APPROVAL_INTEGERS = _typed("value_integer", "CAST(v.ValueInteger AS VARCHAR)", STAGED_APPROVALS_CTE)
REQUEST_STRINGS = _typed("value_string", "v.ValueString", STAGED_REQUESTS_CTE)
REQUEST_TEXTS = _typed("value_text", "v.ValueText", STAGED_REQUESTS_CTE)
APPROVAL_REFERENCE_KEYS = _typed("value_reference", "CAST(v.ValueReference AS VARCHAR)", STAGED_APPROVALS_CTE)

# References of named requests resolved to the referenced object's GUID.
REQUEST_REFERENCE_GUIDS = f"""
WITH {STAGED_REQUESTS_CTE}
SELECT v.ObjectKey, a.Name AS Attribute, o.ObjectID AS Value
FROM value_reference v
JOIN attribute_defs a ON a.Key = v.AttributeKey
JOIN objects o ON o.ObjectKey = v.ValueReference
WHERE v.ObjectKey IN (SELECT ObjectKey FROM staged)
"""

# References of named requests resolved to every display-name row of the referenced object.
REQUEST_REFERENCE_NAMES = f"""
WITH {STAGED_REQUESTS_CTE}
SELECT v.ObjectKey, a.Name || 'Name' AS Attribute, s.ValueString AS Value
FROM value_reference v
JOIN attribute_defs a ON a.Key = v.AttributeKey
JOIN objects o ON o.ObjectKey = v.ValueReference
JOIN value_string s ON s.ObjectKey = v.ValueReference AND s.AttributeKey = 66
WHERE v.ObjectKey IN (SELECT ObjectKey FROM staged)
"""

# Every value of the named requests as long text rows.
REQUEST_LONG_ROWS = " UNION ALL ".join(
    f"SELECT * FROM ({part})"
    for part in (
        REQUEST_MARKERS,
        REQUEST_BOOLEANS,
        REQUEST_DATETIMES,
        _typed("value_integer", "CAST(v.ValueInteger AS VARCHAR)", STAGED_REQUESTS_CTE),
        REQUEST_STRINGS,
        REQUEST_TEXTS,
        REQUEST_REFERENCE_GUIDS,
        REQUEST_REFERENCE_NAMES,
    )
)

# Long rows pivoted to one row per request over the request-log attributes.
REQUEST_PIVOT = f"""
WITH long AS ({REQUEST_LONG_ROWS})
SELECT ObjectKey,
    max(CASE WHEN Attribute = 'Creator' THEN Value END) AS Creator,
    max(CASE WHEN Attribute = 'CreatorName' THEN Value END) AS CreatorName,
    max(CASE WHEN Attribute = 'CreatedTime' THEN Value END) AS CreatedTime,
    max(CASE WHEN Attribute = 'Operation' THEN Value END) AS Operation,
    max(CASE WHEN Attribute = 'Target' THEN Value END) AS Target,
    max(CASE WHEN Attribute = 'TargetName' THEN Value END) AS TargetName,
    max(CASE WHEN Attribute = 'TargetObjectType' THEN Value END) AS TargetObjectType,
    max(CASE WHEN Attribute = 'RequestStatus' THEN Value END) AS RequestStatus,
    max(CASE WHEN Attribute = 'ObjectID' THEN Value END) AS ObjectID
FROM long GROUP BY ObjectKey
"""

_FINAL = "lower(rtrim(Value)) IN ('completed', 'failed', 'denied', 'postprocessingerror')"

# All long rows of requests that have a final status.
FINISHED_REQUEST_ROWS = f"""
WITH long AS ({REQUEST_LONG_ROWS})
SELECT * FROM long
WHERE ObjectKey IN (SELECT ObjectKey FROM long WHERE Attribute = 'RequestStatus' AND {_FINAL})
"""

# Final-status rows among the long rows.
FINAL_STATUS_ROWS = f"""
WITH long AS ({REQUEST_LONG_ROWS})
SELECT * FROM long WHERE Attribute = 'RequestStatus' AND {_FINAL}
"""

# Finished requests in request-log columns before the GUID is filled.
PROJECTED_REQUESTS = f"""
WITH r AS ({FINISHED_REQUESTS})
SELECT ObjectKey, Requestor, RequestorName, RequestTime, Operation, Target, TargetName, TargetObjectType,
       RequestStatus, CAST(NULL AS VARCHAR) AS ObjectID
FROM r
"""

# Stored date-times with attribute names, seconds dropped.
LOCAL_TIMES = """
SELECT v.ObjectKey, a.Name AS Attribute, date_trunc('minute', v.ValueDateTime) AS LocalTime
FROM value_datetime v LEFT JOIN attribute_defs a ON a.Key = v.AttributeKey
"""

# Response -> approval -> request links among named approvals and responses.
RESPONSE_LINKS = f"""
WITH {STAGED_APPROVALS_CTE},
attrs AS (SELECT Key, Name FROM attribute_defs),
approval_of AS (
    SELECT v.ObjectKey, v.ValueReference AS approval FROM value_reference v JOIN attrs a ON a.Key = v.AttributeKey
    WHERE a.Name = 'Approval' AND v.ObjectKey IN (SELECT ObjectKey FROM staged)
),
request_of AS (
    SELECT v.ObjectKey AS approval, v.ValueReference AS request FROM value_reference v JOIN attrs a ON a.Key = v.AttributeKey
    WHERE a.Name = 'Request' AND v.ObjectKey IN (SELECT ObjectKey FROM staged)
)
SELECT p.ObjectKey, max(q.request) AS Request
FROM approval_of p JOIN request_of q ON q.approval = p.approval
GROUP BY p.ObjectKey
"""

# Key-only approval-log rows for named responses.
REGISTERED_RESPONSES = f"""
WITH {STAGED_APPROVALS_CTE}
SELECT DISTINCT v.ObjectKey, CAST(NULL AS VARCHAR) AS Approver, CAST(NULL AS VARCHAR) AS ApproverName,
       CAST(NULL AS TIMESTAMP) AS ApprovalTime, CAST(NULL AS BIGINT) AS Request,
       CAST(NULL AS VARCHAR) AS Decision, CAST(NULL AS VARCHAR) AS Reason
FROM value_string v JOIN attribute_defs a ON a.Key = v.AttributeKey
WHERE a.Name = 'ObjectType' AND lower(rtrim(v.ValueString)) = 'approvalresponse'
  AND v.ObjectKey IN (SELECT ObjectKey FROM staged)
"""

# Logged responses paired with their logged requests.
RESPONSE_REQUEST_PAIRS = f"""
WITH {LOGS_CTE}
SELECT a.ObjectKey AS ResponseKey, a.Request, r.RequestTime, a.ApprovalTime, r.RequestorName, a.ApproverName, a.Decision
FROM approvals_log a JOIN requests_log r ON r.ObjectKey = a.Request
"""

_SERVICE = (
    "('identity manager service account', 'identityservice, service', 'eventbroker, service', "
    "'built-in synchronization account')"
)
_USER = f"(RequestorName IS NOT NULL AND lower(rtrim(RequestorName)) NOT IN {_SERVICE})"


def _day(col: str, day: str) -> str:
    return f"{col} >= TIMESTAMP '{day} 00:00:00' AND {col} < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY"


# Reporting day of the default as_of 2025-03-12 with one day back.
REPORT_DAY = "2025-03-11"

# Logged requests of the reporting day.
REQUESTS_ON_DAY = f"""
WITH {LOGS_CTE}
SELECT * FROM requests_log WHERE {_day("RequestTime", REPORT_DAY)}
"""

# Logged requests made by people.
USER_REQUESTS = f"""
WITH {LOGS_CTE}
SELECT * FROM requests_log WHERE {_USER}
"""

COUNT_REQUESTS = f"""
WITH {LOGS_CTE}
SELECT DATE '{REPORT_DAY}' AS Date, count(*) AS AllRequests FROM requests_log WHERE {_day("RequestTime", REPORT_DAY)}
"""

COUNT_USER_REQUESTS = f"""
WITH {LOGS_CTE}
SELECT DATE '{REPORT_DAY}' AS Date, count(*) FILTER (WHERE {_USER}) AS UserRequests
FROM requests_log WHERE {_day("RequestTime", REPORT_DAY)}
"""

COUNT_APPROVALS = f"""
WITH {LOGS_CTE}
SELECT DATE '{REPORT_DAY}' AS Date, count(*) AS Approvals FROM approvals_log WHERE {_day("ApprovalTime", REPORT_DAY)}
"""

# Hour boundaries crossed between request and response, with the latency bucket.
LATENCY_HOURS = f"""
WITH p AS ({RESPONSE_REQUEST_PAIRS}),
h AS (
    SELECT ResponseKey, Request, date_diff('hour', RequestTime, ApprovalTime) AS Hours
    FROM p WHERE RequestTime IS NOT NULL AND ApprovalTime IS NOT NULL
)
SELECT ResponseKey, Request, Hours,
       CASE WHEN Hours <= 12 THEN 'le12' WHEN Hours <= 24 THEN '12to24' WHEN Hours <= 48 THEN '24to48' ELSE 'gt48' END
         AS Bucket
FROM h
"""


def _bucket_count(column: str, cond: str) -> str:
    return f"""
WITH p AS ({RESPONSE_REQUEST_PAIRS})
SELECT DATE '{REPORT_DAY}' AS Date,
       count(*) FILTER (WHERE RequestTime IS NOT NULL AND {cond.replace("h", "date_diff('hour', RequestTime, ApprovalTime)")}) AS {column}
FROM p WHERE {_day("ApprovalTime", REPORT_DAY)}
"""


COUNT_LE12 = _bucket_count("Approvals12h", "h <= 12")
COUNT_12_24 = _bucket_count("Approvals12to24h", "h > 12 AND h <= 24")
COUNT_24_48 = _bucket_count("Approvals24to48h", "h > 24 AND h <= 48")
COUNT_GT48 = _bucket_count("Approvals48hPlus", "h > 48")

# Seven counters per day over every day of the logs, zeros for quiet days.
TOTALS_BY_DAY = f"""
WITH {LOGS_CTE},
pairs AS (
    SELECT CAST(a.ApprovalTime AS DATE) AS Date, date_diff('hour', r.RequestTime, a.ApprovalTime) AS h
    FROM approvals_log a JOIN requests_log r ON r.ObjectKey = a.Request
    WHERE a.ApprovalTime IS NOT NULL AND r.RequestTime IS NOT NULL
),
bounds AS (
    SELECT min(d) AS first, max(d) AS last FROM (
        SELECT CAST(RequestTime AS DATE) AS d FROM requests_log WHERE RequestTime IS NOT NULL
        UNION ALL SELECT CAST(ApprovalTime AS DATE) FROM approvals_log WHERE ApprovalTime IS NOT NULL)
),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS Date FROM bounds),
rq AS (SELECT CAST(RequestTime AS DATE) AS Date, count(*) AS n, count(*) FILTER (WHERE {_USER}) AS u
       FROM requests_log WHERE RequestTime IS NOT NULL GROUP BY 1),
ap AS (SELECT CAST(ApprovalTime AS DATE) AS Date, count(*) AS n FROM approvals_log WHERE ApprovalTime IS NOT NULL GROUP BY 1),
lt AS (SELECT Date, count(*) FILTER (WHERE h <= 12) AS b1, count(*) FILTER (WHERE h > 12 AND h <= 24) AS b2,
              count(*) FILTER (WHERE h > 24 AND h <= 48) AS b3, count(*) FILTER (WHERE h > 48) AS b4
       FROM pairs GROUP BY 1)
SELECT d.Date, coalesce(rq.n, 0) AS AllRequests, coalesce(rq.u, 0) AS UserRequests, coalesce(ap.n, 0) AS Approvals,
       coalesce(lt.b1, 0) AS Approvals12h, coalesce(lt.b2, 0) AS Approvals12to24h,
       coalesce(lt.b3, 0) AS Approvals24to48h, coalesce(lt.b4, 0) AS Approvals48hPlus
FROM days d LEFT JOIN rq ON rq.Date = d.Date LEFT JOIN ap ON ap.Date = d.Date LEFT JOIN lt ON lt.Date = d.Date
"""

# The reporting day's totals row.
DAY_TOTALS = f"""
WITH t AS ({TOTALS_BY_DAY})
SELECT * FROM t WHERE Date = DATE '{REPORT_DAY}'
"""

# Every value row of the store as text under its attribute name.
STORE_AS_TEXT = """
SELECT v.ObjectKey, a.Name AS Attribute, CASE WHEN v.ValueBoolean THEN '1' WHEN NOT v.ValueBoolean THEN '0' END AS Value
FROM value_boolean v JOIN attribute_defs a ON a.Key = v.AttributeKey
UNION ALL
SELECT v.ObjectKey, a.Name, strftime(date_trunc('minute', v.ValueDateTime), '%Y-%m-%d %H:%M:%S')
FROM value_datetime v JOIN attribute_defs a ON a.Key = v.AttributeKey
UNION ALL
SELECT v.ObjectKey, a.Name, CAST(v.ValueInteger AS VARCHAR) FROM value_integer v JOIN attribute_defs a ON a.Key = v.AttributeKey
UNION ALL
SELECT v.ObjectKey, a.Name, v.ValueString FROM value_string v JOIN attribute_defs a ON a.Key = v.AttributeKey
UNION ALL
SELECT v.ObjectKey, a.Name, v.ValueText FROM value_text v JOIN attribute_defs a ON a.Key = v.AttributeKey
UNION ALL
SELECT v.ObjectKey, a.Name, CAST(v.ValueReference AS VARCHAR) FROM value_reference v JOIN attribute_defs a ON a.Key = v.AttributeKey
"""

# Midnights between creation and commit of finished requests.
COMMIT_DAYS = f"""
WITH r AS ({FINISHED_REQUESTS}),
t AS (
    SELECT ObjectKey, max(CASE WHEN AttributeKey = 40 THEN ValueDateTime END) AS created,
           max(CASE WHEN AttributeKey = 41 THEN ValueDateTime END) AS committed
    FROM value_datetime WHERE AttributeKey IN (40, 41) GROUP BY ObjectKey
)
SELECT r.ObjectKey, t.created, t.committed, CAST(date_diff('day', t.created, t.committed) AS INTEGER) AS days
FROM r JOIN t ON t.ObjectKey = r.ObjectKey
"""


def _scan_value_table(table: str, data_type: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE a.DataType IS NULL OR a.DataType <> '{data_type}'
                        OR v.ObjectKey NOT IN (SELECT ObjectKey FROM objects WHERE ObjectKey IS NOT NULL)) AS rows_bad
FROM {table} v LEFT JOIN attribute_defs a ON a.Key = v.AttributeKey"""


def _scan_keyed(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE {key} IS NULL OR {key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1))
         AS rows_bad
FROM {table}"""


# Rows read, quarantined and kept per store table.
STORE_SCAN = "SELECT table_name, rows_read, rows_bad, rows_read - rows_bad AS rows_kept FROM (" + "\nUNION ALL\n".join(
    [_scan_keyed("objects", "ObjectKey"), _scan_keyed("attribute_defs", "Key")]
    + [
        _scan_value_table(t, d)
        for t, d in (
            ("value_string", "String"),
            ("value_reference", "Reference"),
            ("value_datetime", "DateTime"),
            ("value_text", "Text"),
            ("value_boolean", "Boolean"),
            ("value_integer", "Integer"),
        )
    ]
) + ")"
