"""DuckDB SQL stating what the profile and history reports return, used to test them."""

from nightjar.plans.store_sql import (
    APPROVAL_RESPONSES,
    FINISHED_REQUESTS,
    LATENCY_HOURS,
    RESPONSE_REQUEST_PAIRS,
    TOTALS_BY_DAY,
)

_FINAL = "('completed', 'failed', 'denied', 'postprocessingerror')"
_SERVICE = (
    "('identity manager service account', 'identityservice, service', 'eventbroker, service', "
    "'built-in synchronization account')"
)

# Requests, approvals and responses without any display-name row.
UNNAMED_OBJECTS = """
SELECT ObjectKey, ObjectTypeKey, ObjectID FROM objects
WHERE ObjectTypeKey IN (26, 2, 3) AND ObjectKey NOT IN (SELECT ObjectKey FROM value_string WHERE AttributeKey = 66)
"""

# References to missing objects per attribute name and target.
DANGLING_REFERENCES = """
SELECT a.Name AS Attribute, v.ValueReference, count(*) AS rows, count(DISTINCT v.ObjectKey) AS objects
FROM value_reference v LEFT JOIN attribute_defs a ON a.Key = v.AttributeKey
WHERE v.ValueReference NOT IN (SELECT ObjectKey FROM objects)
GROUP BY a.Name, v.ValueReference
"""

# Request-status spellings with their normal form.
STATUS_VARIANTS = f"""
SELECT ValueString AS raw_status, lower(rtrim(ValueString)) AS normalized,
       CASE WHEN ValueString IS NULL THEN NULL ELSE lower(rtrim(ValueString)) IN {_FINAL} END AS final,
       count(*) AS rows, count(DISTINCT ObjectKey) AS requests
FROM value_string
WHERE AttributeKey = 6 AND ObjectKey IN (SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 26)
GROUP BY ValueString
"""


def _dups(table: str, value: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM (SELECT count(*) AS n FROM {table} GROUP BY ObjectKey, AttributeKey, {value})"""


# Exact repeats per value table.
DUPLICATE_VALUE_ROWS = "\nUNION ALL\n".join(
    _dups(t, v)
    for t, v in (
        ("value_string", "ValueString"),
        ("value_reference", "ValueReference"),
        ("value_datetime", "ValueDateTime"),
        ("value_text", "ValueText"),
        ("value_boolean", "ValueBoolean"),
        ("value_integer", "ValueInteger"),
    )
)


def _multi(table: str, value: str, names: str, text: str) -> str:
    return f"""SELECT v.ObjectKey, a.Name AS Attribute, count(DISTINCT v.{value}) AS "values", {text} AS kept
FROM {table} v JOIN attribute_defs a ON a.Key = v.AttributeKey
WHERE a.Name IN ({names}) AND v.{value} IS NOT NULL
GROUP BY v.ObjectKey, a.Name HAVING count(DISTINCT v.{value}) >= 2"""


# Objects with several distinct values of an attribute expected once.
MULTI_VALUED_SINGLETONS = "\nUNION ALL\n".join(
    [
        _multi("value_string", "ValueString",
               "'DisplayName', 'ObjectType', 'Operation', 'TargetObjectType', 'RequestStatus', 'Decision'",
               "max(v.ValueString)"),
        _multi("value_reference", "ValueReference", "'Creator', 'Target', 'Approval', 'Request'",
               "CAST(max(v.ValueReference) AS VARCHAR)"),
        _multi("value_datetime", "ValueDateTime", "'CreatedTime'",
               "strftime(max(v.ValueDateTime), '%Y-%m-%d %H:%M:%S')"),
    ]
)

# Responses stamped before their approval or request.
CLOCK_SKEW_RESPONSES = """
WITH t AS (SELECT ObjectKey, max(ValueDateTime) AS t FROM value_datetime WHERE AttributeKey = 40 GROUP BY ObjectKey),
pairs AS (
    SELECT DISTINCT v.ObjectKey, v.ValueReference AS approval_key FROM value_reference v
    WHERE v.AttributeKey = 22
      AND v.ObjectKey IN (SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 3)
      AND v.ValueReference IN (SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 2)
),
req AS (SELECT ObjectKey AS approval_key, max(ValueReference) AS request_key FROM value_reference
        WHERE AttributeKey = 23 GROUP BY ObjectKey),
x AS (
    SELECT p.ObjectKey, p.approval_key, q.request_key, rt.t AS response_time, apt.t AS approval_time, qt.t AS request_time
    FROM pairs p JOIN req q ON q.approval_key = p.approval_key
    JOIN t rt ON rt.ObjectKey = p.ObjectKey JOIN t apt ON apt.ObjectKey = p.approval_key
    JOIN t qt ON qt.ObjectKey = q.request_key
)
SELECT ObjectKey, approval_key, request_key, response_time, approval_time,
       CAST(floor((epoch_us(least(CASE WHEN response_time < approval_time THEN approval_time END,
                                  CASE WHEN response_time < request_time THEN request_time END))
                   - epoch_us(response_time)) / 1000000) AS BIGINT) AS skew_seconds
FROM x WHERE approval_time IS NOT NULL AND request_time IS NOT NULL
  AND (response_time < approval_time OR response_time < request_time)
"""

# Size and owner of every group.
GROUP_MEMBERSHIP = """
WITH g AS (SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 15),
names AS (SELECT ObjectKey, max(ValueString) AS dname FROM value_string WHERE AttributeKey = 66 GROUP BY ObjectKey),
m AS (SELECT ObjectKey, count(DISTINCT ValueReference) AS members, count(*) AS member_rows
      FROM value_reference WHERE AttributeKey = 26 GROUP BY ObjectKey),
o AS (SELECT ObjectKey, max(ValueReference) AS owner FROM value_reference WHERE AttributeKey = 28 GROUP BY ObjectKey)
SELECT g.ObjectKey, n.dname AS group_name, coalesce(m.members, 0) AS members, coalesce(m.member_rows, 0) AS member_rows,
       n2.dname AS owner_name
FROM g LEFT JOIN names n ON n.ObjectKey = g.ObjectKey LEFT JOIN m ON m.ObjectKey = g.ObjectKey
LEFT JOIN o ON o.ObjectKey = g.ObjectKey LEFT JOIN names n2 ON n2.ObjectKey = o.owner
"""

# Creation-to-commit minutes of archived requests per operation and status.
LIFECYCLE_DURATIONS = f"""
WITH r AS ({FINISHED_REQUESTS}),
c AS (SELECT ObjectKey, max(ValueDateTime) AS t FROM value_datetime WHERE AttributeKey = 40 GROUP BY ObjectKey),
m AS (SELECT ObjectKey, max(ValueDateTime) AS t FROM value_datetime WHERE AttributeKey = 41 GROUP BY ObjectKey),
x AS (
    SELECT r.Operation, lower(trim(r.RequestStatus)) AS status,
           CAST(floor((epoch_us(m.t) - epoch_us(c.t)) / 60000000) AS BIGINT) AS minutes
    FROM r LEFT JOIN c ON c.ObjectKey = r.ObjectKey LEFT JOIN m ON m.ObjectKey = r.ObjectKey
)
SELECT Operation, status, count(*) AS requests, count(minutes) AS committed, avg(minutes) AS avg_minutes,
       max(minutes) AS max_minutes
FROM x GROUP BY Operation, status
"""

# Latency per approver.
LATENCY_BY_APPROVER = f"""
WITH l AS ({LATENCY_HOURS}), a AS ({APPROVAL_RESPONSES})
SELECT a.Approver, max(a.ApproverName) AS ApproverName, count(*) AS responses,
       count(*) FILTER (WHERE lower(rtrim(a.Decision)) = 'rejected') AS rejected,
       avg(l.Hours) AS avg_hours, max(l.Hours) AS max_hours, count(*) FILTER (WHERE l.Hours > 48) AS over48
FROM l JOIN a ON a.ObjectKey = l.ResponseKey
GROUP BY a.Approver
"""

# Responses per approver and day.
APPROVER_WORKLOAD = f"""
WITH a AS ({APPROVAL_RESPONSES})
SELECT CAST(ApprovalTime AS DATE) AS day, Approver,
       count(*) FILTER (WHERE lower(rtrim(Decision)) = 'approved') AS approved,
       count(*) FILTER (WHERE lower(rtrim(Decision)) = 'rejected') AS rejected,
       count(*) FILTER (WHERE Decision IS NULL OR lower(rtrim(Decision)) NOT IN ('approved', 'rejected')) AS other,
       count(*) AS total
FROM a WHERE ApprovalTime IS NOT NULL
GROUP BY 1, 2
"""

# Archived requests per day, status and operation.
VOLUME_BY_STATUS = f"""
WITH r AS ({FINISHED_REQUESTS})
SELECT CAST(RequestTime AS DATE) AS day, lower(trim(RequestStatus)) AS status, Operation, count(*) AS requests,
       count(*) FILTER (WHERE RequestorName IS NOT NULL AND lower(rtrim(RequestorName)) NOT IN {_SERVICE}) AS user_requests
FROM r WHERE RequestTime IS NOT NULL
GROUP BY 1, 2, 3
"""

# Ten most active requestors per month.
TOP_REQUESTORS = f"""
WITH r AS ({FINISHED_REQUESTS}),
g AS (
    SELECT CAST(date_trunc('month', RequestTime) AS DATE) AS month, Requestor, count(*) AS requests,
           max(RequestorName) AS RequestorName
    FROM r WHERE RequestTime IS NOT NULL AND Requestor IS NOT NULL GROUP BY 1, 2
),
k AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY requests DESC, Requestor ASC) AS rank FROM g)
SELECT month, CAST(rank AS INTEGER) AS rank, Requestor, RequestorName, requests FROM k WHERE rank <= 10
"""

# Named requests without a final status at 2025-04-28 00:00.
PENDING_REQUESTS = f"""
WITH pend AS (
    SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 26
      AND ObjectKey IN (SELECT ObjectKey FROM value_string WHERE AttributeKey = 66)
      AND ObjectKey NOT IN (SELECT ObjectKey FROM value_string WHERE AttributeKey = 6
                            AND lower(rtrim(ValueString)) IN {_FINAL})
),
s AS (SELECT ObjectKey, max(ValueString) AS status FROM value_string WHERE AttributeKey = 6 GROUP BY ObjectKey),
c AS (SELECT ObjectKey, max(ValueDateTime) AS created FROM value_datetime WHERE AttributeKey = 40 GROUP BY ObjectKey),
a AS (SELECT ValueReference AS ObjectKey, count(DISTINCT ObjectKey) AS approvals FROM value_reference
      WHERE AttributeKey = 23 AND ObjectKey IN (SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 2)
      GROUP BY ValueReference)
SELECT p.ObjectKey, s.status, c.created,
       CAST(floor((epoch_us(TIMESTAMP '2025-04-28 00:00:00') - epoch_us(c.created)) / 3600000000) AS BIGINT) AS age_hours,
       coalesce(a.approvals, 0) AS approvals
FROM pend p LEFT JOIN s ON s.ObjectKey = p.ObjectKey LEFT JOIN c ON c.ObjectKey = p.ObjectKey
LEFT JOIN a ON a.ObjectKey = p.ObjectKey
"""

# Responses over 48 hour boundaries.
SLA_BREACHES = f"""
WITH p AS ({RESPONSE_REQUEST_PAIRS}), l AS ({LATENCY_HOURS})
SELECT p.ResponseKey, p.Request, p.RequestorName, p.ApproverName, p.RequestTime, p.ApprovalTime, l.Hours, p.Decision
FROM p JOIN l ON l.ResponseKey = p.ResponseKey WHERE l.Hours > 48
"""

# Requests per target in time order with the previous one.
TARGET_HISTORY = f"""
WITH r AS ({FINISHED_REQUESTS}),
o AS (
    SELECT ObjectKey, Target, TargetName, RequestTime,
           row_number() OVER w AS seq, lag(ObjectKey) OVER w AS prev_request, lag(RequestTime) OVER w AS prev_time
    FROM r WHERE Target IS NOT NULL
    WINDOW w AS (PARTITION BY Target ORDER BY RequestTime ASC NULLS LAST, ObjectKey ASC)
)
SELECT ObjectKey, Target, TargetName, RequestTime, CAST(seq AS INTEGER) AS seq, prev_request,
       CAST(floor((epoch_us(RequestTime) - epoch_us(prev_time)) / 60000000) AS BIGINT) AS gap_minutes
FROM o
"""

# Finished requests and requestors per management policy.
POLICY_REQUESTS = f"""
WITH r AS ({FINISHED_REQUESTS}),
p AS (SELECT DISTINCT ObjectKey, ValueReference AS policy_key FROM value_reference WHERE AttributeKey = 25),
names AS (SELECT ObjectKey, max(ValueString) AS dname FROM value_string WHERE AttributeKey = 66 GROUP BY ObjectKey),
x AS (SELECT p.policy_key, r.ObjectKey, r.Requestor, r.RequestStatus FROM p JOIN r ON r.ObjectKey = p.ObjectKey)
SELECT x.policy_key, n.dname AS policy_name, count(DISTINCT x.ObjectKey) AS requests,
       count(DISTINCT x.Requestor) AS requestors,
       count(DISTINCT CASE WHEN lower(rtrim(x.RequestStatus)) = 'denied' THEN x.ObjectKey END) AS denied
FROM x LEFT JOIN names n ON n.ObjectKey = x.policy_key
GROUP BY x.policy_key, n.dname
"""

# Rejection share per management policy.
POLICY_DECISIONS = f"""
WITH a AS ({APPROVAL_RESPONSES}),
p AS (SELECT DISTINCT ObjectKey, ValueReference AS policy_key FROM value_reference WHERE AttributeKey = 25),
x AS (SELECT p.policy_key, a.Decision FROM a JOIN p ON p.ObjectKey = a.Request WHERE a.Request IS NOT NULL)
SELECT policy_key, count(*) AS responses, count(*) FILTER (WHERE lower(rtrim(Decision)) = 'rejected') AS rejected,
       (count(*) FILTER (WHERE lower(rtrim(Decision)) = 'rejected'))::DOUBLE / count(*) AS reject_rate
FROM x GROUP BY policy_key
"""

# Bursts of requests per creator, 30 quiet minutes apart.
REQUESTOR_SESSIONS = """
WITH req AS (SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 26),
c AS (SELECT ObjectKey, max(ValueReference) AS Creator FROM value_reference
      WHERE AttributeKey = 20 AND ObjectKey IN (SELECT ObjectKey FROM req) GROUP BY ObjectKey),
t AS (SELECT ObjectKey, max(ValueDateTime) AS ts FROM value_datetime
      WHERE AttributeKey = 40 AND ObjectKey IN (SELECT ObjectKey FROM req) GROUP BY ObjectKey),
e AS (SELECT c.Creator, t.ts FROM c JOIN t ON t.ObjectKey = c.ObjectKey WHERE c.Creator IS NOT NULL AND t.ts IS NOT NULL),
m AS (SELECT Creator, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY Creator ORDER BY ts)),
s AS (SELECT Creator, ts, sum(new) OVER (PARTITION BY Creator ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT Creator, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests FROM s GROUP BY Creator, sid
"""

# Most-targeted objects.
TOP_TARGETS = """
SELECT ValueReference AS Target, count(*) AS requests FROM value_reference
WHERE AttributeKey = 21 AND ObjectKey IN (SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 26)
GROUP BY ValueReference ORDER BY requests DESC, Target ASC LIMIT 20
"""

# Manager-chain depth and top, NULL on cycles.
MANAGER_LEVELS = """
WITH RECURSIVE people AS (SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 24),
n AS (SELECT count(*) AS n FROM people),
edges AS (
    SELECT v.ObjectKey, max(v.ValueReference) AS mgr FROM value_reference v
    WHERE v.AttributeKey = 27 AND v.ObjectKey IN (SELECT ObjectKey FROM people) GROUP BY v.ObjectKey
),
e AS (SELECT ObjectKey, mgr FROM edges WHERE mgr IN (SELECT ObjectKey FROM objects)),
walk(start, node, depth) AS (
    SELECT ObjectKey, ObjectKey, 0 FROM people
    UNION ALL
    SELECT w.start, e.mgr, w.depth + 1 FROM walk w JOIN e ON e.ObjectKey = w.node
    WHERE w.depth <= (SELECT n FROM n)
),
last AS (SELECT start, max(depth) AS depth, arg_max(node, depth) AS top FROM walk GROUP BY start)
SELECT start AS ObjectKey,
       CAST(CASE WHEN depth > (SELECT n FROM n) THEN NULL ELSE depth END AS INTEGER) AS depth,
       CASE WHEN depth > (SELECT n FROM n) THEN NULL ELSE top END AS top_key
FROM last
"""

# Totals of every day that has a logged request or response.
STREAMED_DAILY_TOTALS = f"""
WITH t AS ({TOTALS_BY_DAY}) SELECT * FROM t WHERE AllRequests > 0 OR Approvals > 0
"""

# Distinct requests and creators per UTC hour of creation.
HOURLY_REQUESTS = """
WITH e AS (
    SELECT DISTINCT ObjectKey, date_trunc('hour', ValueDateTime) AS window_start FROM value_datetime
    WHERE AttributeKey = 40 AND ValueDateTime IS NOT NULL
      AND ObjectKey IN (SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 26)
),
c AS (SELECT ObjectKey, ValueReference AS Creator FROM value_reference WHERE AttributeKey = 20)
SELECT e.window_start, count(DISTINCT e.ObjectKey) AS requests, count(DISTINCT c.Creator) AS requestors
FROM e LEFT JOIN c ON c.ObjectKey = e.ObjectKey
GROUP BY e.window_start
"""

# Sliding 24-hour response and rejection counts starting every hour.
SLIDING_APPROVALS = """
WITH r AS (SELECT ObjectKey FROM objects WHERE ObjectTypeKey = 3),
e AS (SELECT ObjectKey, max(ValueDateTime) AS t FROM value_datetime
      WHERE AttributeKey = 40 AND ObjectKey IN (SELECT ObjectKey FROM r) GROUP BY ObjectKey),
d AS (SELECT ObjectKey, max(ValueString) AS d FROM value_string WHERE AttributeKey = 8 GROUP BY ObjectKey),
w AS (SELECT e.ObjectKey, date_trunc('hour', e.t) - to_hours(i) AS window_start,
             coalesce(lower(rtrim(d.d)) = 'rejected', false) AS rej
      FROM e LEFT JOIN d ON d.ObjectKey = e.ObjectKey, range(0, 24) AS h(i) WHERE e.t IS NOT NULL)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS responses,
       count(*) FILTER (WHERE rej) AS rejected
FROM w GROUP BY window_start
"""

# Latency buckets of linked responses per management policy rule.
POLICY_LATENCY = f"""
WITH l AS ({LATENCY_HOURS}),
p AS (SELECT DISTINCT ObjectKey, ValueReference AS policy_key FROM value_reference WHERE AttributeKey = 25)
SELECT p.policy_key, count(*) AS responses,
       count(*) FILTER (WHERE l.Bucket = 'le12') AS le12, count(*) FILTER (WHERE l.Bucket = '12to24') AS h12to24,
       count(*) FILTER (WHERE l.Bucket = '24to48') AS h24to48, count(*) FILTER (WHERE l.Bucket = 'gt48') AS gt48,
       avg(l.Hours) AS avg_hours
FROM l JOIN p ON p.ObjectKey = l.Request
GROUP BY p.policy_key
"""
