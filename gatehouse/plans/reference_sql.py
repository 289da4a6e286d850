"""Reference SQL for DuckDB, stating independently what each job returns.

Tests run these over the same Parquet tables, registered as views under
their table names, and compare the results with the Spark jobs. The
sequential import is stated as a recursive fixed point over the uploads
that repeat an event.
"""

# UTF-16LE bytes of BMP text, for SHA-256 row hashes.
_UTF16LE = (
    "from_hex(list_aggregate(list_transform(string_split({s}, ''), "
    "lambda c: printf('%02x%02x', unicode(c) % 256, unicode(c) // 256)), 'string_agg', ''))"
)


def _hash(expr: str) -> str:
    return "lower(sha256(" + _UTF16LE.format(s=expr) + "))"


_IMPORT_CTES = """
batches AS (
  SELECT batch_id, min(stg_id) AS seq, min(loaded_at) AS first_loaded_at, count(*) AS staged_rows
  FROM punch_raw GROUP BY batch_id),
done AS (
  SELECT DISTINCT batch_id FROM import_log
  WHERE status = 'COMPLETED' AND operation = 'IMPORT_ATTENDANCE'),
todo AS (SELECT * FROM batches WHERE batch_id NOT IN (SELECT batch_id FROM done)),
acc AS (
  SELECT u.user_id, p.punch_at, p.device_id, upper(trim(p.direction)) AS direction, p.batch_id, t.seq
  FROM punch_raw p
  JOIN todo t ON t.batch_id = p.batch_id
  JOIN dim_user u ON u.external_ref = p.user_external_ref
  WHERE upper(trim(p.direction)) IN ('IN', 'OUT')),
pb AS (
  SELECT user_id, punch_at, device_id, direction, batch_id, seq, count(*) AS n
  FROM acc GROUP BY user_id, punch_at, device_id, direction, batch_id, seq),
rep AS (SELECT DISTINCT user_id, punch_at, device_id, direction FROM pb WHERE n >= 2),
cont AS (SELECT pb.* FROM pb SEMI JOIN rep USING (user_id, punch_at, device_id, direction)),
fp(rnd, batch_id) AS (
  SELECT 0, NULL::VARCHAR
  UNION ALL
  (WITH prev AS (SELECT * FROM fp),
        r AS (SELECT max(rnd) AS rnd FROM prev),
        f AS (SELECT batch_id FROM prev WHERE batch_id IS NOT NULL),
        ok AS (
          SELECT user_id, punch_at, device_id, direction, min(seq) AS m
          FROM cont ANTI JOIN f USING (batch_id)
          GROUP BY user_id, punch_at, device_id, direction),
        trig AS (
          SELECT DISTINCT c.batch_id FROM cont c
          LEFT JOIN ok o USING (user_id, punch_at, device_id, direction)
          WHERE c.n >= 2 AND (o.m IS NULL OR o.m >= c.seq)),
        nxt AS (SELECT batch_id FROM f UNION SELECT batch_id FROM trig)
   SELECT r.rnd + 1, NULL FROM r WHERE (SELECT count(*) FROM nxt) > (SELECT count(*) FROM f)
   UNION ALL
   SELECT r.rnd + 1, nxt.batch_id FROM r, nxt WHERE (SELECT count(*) FROM nxt) > (SELECT count(*) FROM f))),
failed AS (SELECT batch_id FROM fp WHERE rnd = (SELECT max(rnd) FROM fp) AND batch_id IS NOT NULL),
facts AS (
  SELECT user_id, punch_at, device_id, direction, arg_min(batch_id, seq) AS batch_id
  FROM pb ANTI JOIN failed USING (batch_id)
  GROUP BY user_id, punch_at, device_id, direction)
"""


def _close_ctes(facts: str, first: str, last: str) -> str:
    return f"""
days AS (SELECT CAST(unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS DATE) AS d),
roll AS (
  SELECT user_id, CAST(punch_at AS DATE) AS d,
         min(CASE WHEN direction = 'IN' THEN punch_at END) AS first_in,
         max(CASE WHEN direction = 'OUT' THEN punch_at END) AS last_out
  FROM {facts}
  WHERE punch_at >= CAST(DATE '{first}' AS TIMESTAMP) AND punch_at < CAST(DATE '{last}' + 1 AS TIMESTAMP)
  GROUP BY user_id, CAST(punch_at AS DATE)),
fill AS (
  SELECT u.user_id, days.d, NULL::TIMESTAMP AS first_in, NULL::TIMESTAMP AS last_out
  FROM dim_user u CROSS JOIN days
  WHERE u.is_active AND NOT EXISTS (SELECT 1 FROM roll r WHERE r.user_id = u.user_id AND r.d = days.d)),
allrows AS (SELECT * FROM roll UNION ALL SELECT * FROM fill),
closed AS (
  SELECT user_id, d AS attendance_date, first_in, last_out,
         CAST(CASE WHEN first_in IS NOT NULL AND last_out IS NOT NULL
                   THEN date_diff('minute', first_in, last_out) END AS INTEGER) AS duration_minutes
  FROM allrows),
daily AS (
  SELECT user_id, attendance_date, first_in, last_out, duration_minutes,
         CASE WHEN first_in IS NULL THEN 'absent'
              WHEN coalesce(duration_minutes, 0) < 240 THEN 'half-day'
              WHEN CAST(first_in AS TIME) > TIME '10:30:00' THEN 'late'
              ELSE 'present' END AS status
  FROM closed)
"""


_SPAN = ("2025-08-01", "2026-07-31")
_DAILY = "WITH RECURSIVE" + _IMPORT_CTES + "," + _close_ctes("facts", *_SPAN)

IMPORTED_FACTS = (
    "WITH RECURSIVE" + _IMPORT_CTES
    + "SELECT user_id, punch_at, device_id, direction, batch_id, "
    + _hash("concat_ws('|', CAST(user_id AS VARCHAR), strftime(punch_at, '%Y-%m-%d %H:%M:%S'), device_id, direction)")
    + " AS row_hash FROM facts"
)

_DUP_MESSAGE = """
msg AS (
  SELECT c.batch_id,
         arg_min(concat('duplicate new event (user_id, punch_at, device_id, direction) = (',
                        concat_ws(', ', CAST(c.user_id AS VARCHAR), strftime(c.punch_at, '%Y-%m-%d %H:%M:%S'),
                                  c.device_id, c.direction),
                        ') staged ', CAST(c.n AS VARCHAR), ' times in the upload; nothing inserted'),
                 (c.user_id, c.punch_at, c.device_id, c.direction, c.n)) AS error_message
  FROM cont c SEMI JOIN failed USING (batch_id)
  LEFT JOIN (SELECT user_id, punch_at, device_id, direction, min(seq) AS m
             FROM cont ANTI JOIN failed USING (batch_id)
             GROUP BY user_id, punch_at, device_id, direction) o
    USING (user_id, punch_at, device_id, direction)
  WHERE c.n >= 2 AND (o.m IS NULL OR o.m > c.seq)
  GROUP BY c.batch_id)
"""

IMPORT_RUN_LOG = (
    "WITH RECURSIVE" + _IMPORT_CTES + "," + _DUP_MESSAGE + """,
landed AS (SELECT batch_id, count(*) AS k FROM facts GROUP BY batch_id)
SELECT CAST((SELECT coalesce(max(log_id), 0) FROM import_log) + b.seq AS BIGINT) AS log_id,
       b.batch_id, 'IMPORT_ATTENDANCE' AS operation,
       CASE WHEN b.batch_id IN (SELECT batch_id FROM done) THEN 'SKIPPED_IDEMPOTENT'
            WHEN m.batch_id IS NOT NULL THEN 'FAILED' ELSE 'COMPLETED' END AS status,
       CAST(CASE WHEN b.batch_id IN (SELECT batch_id FROM done) OR m.batch_id IS NOT NULL THEN NULL
                 ELSE coalesce(l.k, 0) END AS INTEGER) AS rows_affected,
       m.error_message
FROM batches b LEFT JOIN msg m USING (batch_id) LEFT JOIN landed l USING (batch_id)
"""
)

IMPORT_RERUN_OUTCOMES = (
    "WITH RECURSIVE" + _IMPORT_CTES + """
SELECT b.batch_id,
       CASE WHEN b.batch_id IN (SELECT batch_id FROM failed) THEN 'FAILED' ELSE 'SKIPPED_IDEMPOTENT' END AS status,
       CAST(NULL AS INTEGER) AS rows_affected
FROM batches b
"""
)

CLOSED_DAYS = _DAILY + "SELECT * FROM daily"

STATUS_FOR_DAY = "WITH RECURSIVE" + _IMPORT_CTES + "," + _close_ctes("facts", "2026-01-14", "2026-01-14") + "SELECT * FROM daily"

NIGHTLY_CLOSE = (
    "WITH RECURSIVE" + _IMPORT_CTES + """,
seen AS (
  SELECT f.* FROM facts f JOIN batches b USING (batch_id)
  WHERE greatest(CAST(b.first_loaded_at AS DATE) - 1, DATE '2025-08-01') <= CAST(f.punch_at AS DATE)),
""" + _close_ctes("seen", *_SPAN) + "SELECT * FROM daily"
)

LATE_FACT_DAYS = (
    "WITH RECURSIVE" + _IMPORT_CTES + """
SELECT CAST(f.punch_at AS DATE) AS attendance_date, count(*) AS late_facts
FROM facts f JOIN batches b USING (batch_id)
WHERE b.first_loaded_at >= CAST(CAST(f.punch_at AS DATE) + 2 AS TIMESTAMP)
GROUP BY 1
"""
)

LATE_STAGED_PUNCHES = """
SELECT CAST(punch_at AS DATE) AS punch_date, count(*) AS late_rows,
       count(DISTINCT user_external_ref) AS late_users,
       CAST(max(date_diff('day', CAST(punch_at AS DATE), CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM punch_raw
WHERE loaded_at >= CAST(CAST(punch_at AS DATE) + 2 AS TIMESTAMP)
GROUP BY 1
"""

_CALENDAR = """
cal AS (
  SELECT d AS full_date, strftime(d, '%A') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d))
"""

ATTENDANCE_DAILY_VIEW = _DAILY + "," + _CALENDAR + """
SELECT d.attendance_date, c.day_name, c.is_weekend, d.user_id, u.external_ref, u.full_name, u.role,
       p.program_code, p.program_name, d.first_in, d.last_out, d.duration_minutes, d.status
FROM daily d JOIN dim_user u USING (user_id) JOIN cal c ON c.full_date = d.attendance_date
LEFT JOIN dim_program p ON p.program_id = u.program_id
"""


def _pct(num: str, den: str) -> str:
    # 100 * num / den rounded half up to hundredths, in exact integer arithmetic.
    q = f"(sign({num}) * sign({den}) * ((20000 * abs({num}) + abs({den})) // (2 * abs({den}))))"
    return f"CAST(CAST({q} AS DECIMAL(12,0)) * 0.01 AS DECIMAL(5,2))"


def _pct_or_zero(num: str, den: str) -> str:
    return f"CASE WHEN {den} IS NULL THEN NULL WHEN {den} = 0 THEN CAST(0 AS DECIMAL(5,2)) ELSE {_pct(num, den)} END"


_WORKING_DAYS = """
wd AS (
  SELECT d FROM (SELECT CAST(unnest(generate_series(DATE '2025-08-01', DATE '2026-07-31', INTERVAL 1 DAY)) AS DATE) AS d)
  WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday_date FROM holiday))
"""

ABSENTEEISM = _DAILY + "," + _WORKING_DAYS + """,
k AS (
  SELECT CAST((SELECT count(*) FROM wd) AS INTEGER) AS working_days,
         CAST((SELECT count(*) FROM dim_user WHERE is_active) AS BIGINT) AS active_users,
         CAST((SELECT count(*) FROM daily WHERE status = 'absent') AS BIGINT) AS absent_records)
SELECT DATE '2025-08-01' AS from_date, DATE '2026-07-31' AS to_date, working_days, active_users,
       CAST(working_days * active_users AS BIGINT) AS expected_records, absent_records,
       """ + _pct_or_zero("absent_records", "working_days * active_users") + """ AS absenteeism_pct
FROM k
"""

MONTHLY_ABSENTEEISM = _DAILY + "," + _WORKING_DAYS + """,
months AS (
  SELECT CAST(m AS DATE) AS from_date, CAST(last_day(m) AS DATE) AS to_date
  FROM (SELECT unnest(generate_series(DATE '2025-08-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS m)),
k AS (
  SELECT from_date, to_date,
         CAST((SELECT count(*) FROM wd WHERE d BETWEEN from_date AND to_date) AS INTEGER) AS working_days,
         CAST((SELECT count(*) FROM dim_user WHERE is_active) AS BIGINT) AS active_users,
         CAST((SELECT count(*) FROM daily WHERE status = 'absent' AND attendance_date BETWEEN from_date AND to_date) AS BIGINT)
           AS absent_records
  FROM months)
SELECT from_date, to_date, working_days, active_users, CAST(working_days * active_users AS BIGINT) AS expected_records,
       absent_records, """ + _pct_or_zero("absent_records", "working_days * active_users") + """ AS absenteeism_pct
FROM k
"""

ABSENTEEISM_BY_PROGRAM = _DAILY + """,
j AS (
  SELECT p.program_code, p.program_name, u.user_id, d.status
  FROM dim_user u JOIN dim_program p ON p.program_id = u.program_id
  LEFT JOIN daily d ON d.user_id = u.user_id
  WHERE u.is_active),
g AS (
  SELECT program_code, program_name, count(DISTINCT user_id) AS users_in_program,
         count(*) FILTER (WHERE status = 'absent') AS absences, count(*) AS joined
  FROM j GROUP BY program_code, program_name)
SELECT program_code, program_name, CAST(users_in_program AS BIGINT) AS users_in_program,
       CAST(absences AS BIGINT) AS absences, """ + _pct_or_zero("absences", "joined") + """ AS absenteeism_pct
FROM g
"""

_CENTS = "CAST({x} * 100 AS HUGEINT)"

COLLECTION_RATE = """
WITH s AS (
  SELECT CAST(sum(amount) AS DECIMAL(28,2)) AS invoiced, CAST(sum(amount - balance) AS DECIMAL(28,2)) AS collected,
         CAST(sum(balance) AS DECIMAL(28,2)) AS outstanding_balance
  FROM fact_invoice WHERE invoice_date BETWEEN DATE '2025-08-01' AND DATE '2026-07-31')
SELECT DATE '2025-08-01' AS from_date, DATE '2026-07-31' AS to_date, invoiced, collected, outstanding_balance,
       """ + _pct_or_zero(_CENTS.format(x="collected"), _CENTS.format(x="invoiced")) + """ AS collection_pct
FROM s
"""

MONTHLY_COLLECTION_RATE = """
WITH months AS (
  SELECT CAST(m AS DATE) AS from_date, CAST(last_day(m) AS DATE) AS to_date
  FROM (SELECT unnest(generate_series(DATE '2025-08-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS m)),
s AS (
  SELECT m.from_date, m.to_date, CAST(sum(i.amount) AS DECIMAL(28,2)) AS invoiced,
         CAST(sum(i.amount - i.balance) AS DECIMAL(28,2)) AS collected, CAST(sum(i.balance) AS DECIMAL(28,2)) AS outstanding_balance
  FROM months m LEFT JOIN fact_invoice i ON i.invoice_date BETWEEN m.from_date AND m.to_date
  GROUP BY m.from_date, m.to_date)
SELECT from_date, to_date, invoiced, collected, outstanding_balance,
       """ + _pct_or_zero(_CENTS.format(x="collected"), _CENTS.format(x="invoiced")) + """ AS collection_pct
FROM s
"""

AGING_BUCKETS = """
SELECT bucket, count(*) AS invoice_count, CAST(sum(balance) AS DECIMAL(28,2)) AS outstanding
FROM (SELECT balance,
             CASE WHEN date_diff('day', due_date, DATE '2026-07-31') <= 30 THEN '0-30'
                  WHEN date_diff('day', due_date, DATE '2026-07-31') <= 60 THEN '31-60'
                  WHEN date_diff('day', due_date, DATE '2026-07-31') <= 90 THEN '61-90'
                  ELSE '90+' END AS bucket
      FROM fact_invoice WHERE balance > 0)
GROUP BY bucket
"""

TOP_OUTSTANDING = """
WITH g AS (
  SELECT p.program_code, p.program_name, CAST(sum(i.balance) AS DECIMAL(28,2)) AS outstanding
  FROM fact_invoice i JOIN dim_user u ON u.user_id = i.user_id JOIN dim_program p ON p.program_id = u.program_id
  WHERE i.balance > 0 GROUP BY p.program_code, p.program_name)
SELECT CAST(row_number() OVER (ORDER BY outstanding DESC, program_code) AS INTEGER) AS position,
       program_code, program_name, outstanding
FROM g ORDER BY outstanding DESC, program_code LIMIT 10
"""

FINANCE_SUMMARY = """
WITH s AS (
  SELECT user_id, CAST(sum(amount) AS DECIMAL(28,2)) AS invoiced, CAST(sum(amount - balance) AS DECIMAL(28,2)) AS collected,
         CAST(sum(balance) AS DECIMAL(28,2)) AS outstanding, count(*) FILTER (WHERE balance > 0) AS open_invoice_count,
         min(due_date) FILTER (WHERE balance > 0) AS oldest_open_due_date
  FROM fact_invoice GROUP BY user_id)
SELECT u.user_id, u.external_ref, u.full_name, u.role, p.program_code, p.program_name, s.invoiced, s.collected,
       s.outstanding, CAST(s.open_invoice_count AS BIGINT) AS open_invoice_count, s.oldest_open_due_date,
       CAST(coalesce(date_diff('day', s.oldest_open_due_date, DATE '2026-07-31'), 0) AS INTEGER) AS oldest_open_age_days
FROM dim_user u LEFT JOIN s USING (user_id) LEFT JOIN dim_program p ON p.program_id = u.program_id
"""

PAYMENT_RECONCILIATION = """
WITH p AS (SELECT invoice_id, sum(amount) AS paid FROM fact_payment GROUP BY invoice_id),
j AS (
  SELECT i.invoice_id, i.status, i.amount, i.balance, CAST(coalesce(p.paid, 0) AS DECIMAL(28,2)) AS paid_total
  FROM fact_invoice i LEFT JOIN p USING (invoice_id))
SELECT invoice_id, status, amount, balance, paid_total,
       CAST((amount - balance) - paid_total AS DECIMAL(28,2)) AS difference
FROM j WHERE (amount - balance) - paid_total <> 0
"""

INVOICE_BUSINESS_DAYS = """
WITH cal AS (
  SELECT d FROM (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
  WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday_date FROM holiday))
SELECT i.invoice_id,
       CAST((SELECT count(*) FROM cal WHERE cal.d BETWEEN i.invoice_date AND i.due_date) AS INTEGER) AS business_days
FROM fact_invoice i
"""

INVOICE_TERM_DAYS = """
SELECT invoice_id,
       CAST(unnest(generate_series(invoice_date, greatest(invoice_date, coalesce(due_date, invoice_date)), INTERVAL 1 DAY))
            AS DATE) AS full_date
FROM fact_invoice
"""

BUSINESS_DAYS_BY_MONTH = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-08-01', DATE '2026-07-31', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(count(*) AS INTEGER) AS calendar_days,
       CAST(count(*) FILTER (WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday_date FROM holiday)) AS INTEGER) AS business_days,
       CAST(count(*) FILTER (WHERE isodow(d) <= 5 AND d IN (SELECT holiday_date FROM holiday)) AS INTEGER) AS holidays_on_weekdays
FROM d GROUP BY 1
"""

TENURE_YEARS = """
SELECT user_id,
       CAST(CASE WHEN joined_on IS NULL THEN NULL
                 WHEN joined_on + to_years(CAST(year(DATE '2026-07-31') - year(joined_on) AS INTEGER)) > DATE '2026-07-31'
                 THEN year(DATE '2026-07-31') - year(joined_on) - 1
                 ELSE year(DATE '2026-07-31') - year(joined_on) END AS INTEGER) AS tenure_years
FROM dim_user
"""

SOURCE_FILE_ITEMS = """
WITH items AS (
  SELECT log_id, list_filter(list_transform(string_split(source, ','), lambda x: trim(x)), lambda x: x <> '') AS arr
  FROM import_log WHERE source IS NOT NULL)
SELECT log_id, CAST(generate_subscripts(arr, 1) AS INTEGER) AS ordinal, unnest(arr) AS value FROM items
"""

CURRENT_USER_TABLE = "SELECT * FROM dim_user"

_SNAPSHOT_ELEMENTS = """
el AS (
  SELECT feed_id, CAST(generate_subscripts(arr, 1) AS INTEGER) AS position, unnest(arr) AS e
  FROM (SELECT feed_id, CAST(json(payload) AS JSON[]) AS arr FROM snapshot_feed)),
ok_calls AS (
  SELECT feed_id FROM el GROUP BY feed_id
  HAVING bool_and(coalesce(regexp_full_match(e->>'effective_from', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND try_strptime(e->>'effective_from', '%Y-%m-%d') IS NOT NULL, false))),
snaps AS (
  SELECT feed_id, position, e->>'external_ref' AS external_ref, e->>'full_name' AS full_name,
         e->>'program_code' AS program_code, e->>'section' AS section,
         CAST(e->>'effective_from' AS DATE) AS effective_from
  FROM el SEMI JOIN ok_calls USING (feed_id))
"""

SNAPSHOT_ROWS = "WITH" + _SNAPSHOT_ELEMENTS + "SELECT * FROM snaps"

ORPHAN_SNAPSHOT_PROGRAMS = "WITH" + _SNAPSHOT_ELEMENTS + """
SELECT program_code AS orphan_value, count(*) AS row_count FROM snaps
WHERE program_code IS NULL OR program_code NOT IN (SELECT program_code FROM dim_program)
GROUP BY program_code ORDER BY row_count DESC, orphan_value ASC NULLS FIRST LIMIT 100
"""

REJECTED_STAGED = """
WITH done AS (SELECT DISTINCT batch_id FROM import_log WHERE status = 'COMPLETED' AND operation = 'IMPORT_ATTENDANCE')
SELECT p.stg_id, p.batch_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dim_user u WHERE u.external_ref = p.user_external_ref) THEN 'unknown_user'
            ELSE 'bad_direction' END AS reason
FROM punch_raw p
WHERE p.batch_id NOT IN (SELECT batch_id FROM done)
  AND (NOT EXISTS (SELECT 1 FROM dim_user u WHERE u.external_ref = p.user_external_ref)
       OR upper(trim(p.direction)) NOT IN ('IN', 'OUT'))
"""

PENDING_BATCHES = """
WITH b AS (SELECT batch_id, count(*) AS staged_rows FROM punch_raw GROUP BY batch_id),
a AS (
  SELECT batch_id, count(*) AS attempts, arg_max(status, (started_at, log_id)) AS last_status,
         bool_or(status = 'COMPLETED') AS done
  FROM import_log WHERE operation = 'IMPORT_ATTENDANCE' GROUP BY batch_id)
SELECT b.batch_id, CAST(b.staged_rows AS BIGINT) AS staged_rows, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts,
       a.last_status, CASE WHEN coalesce(a.done, false) THEN 'skip' ELSE 'import' END AS action
FROM b LEFT JOIN a USING (batch_id)
"""

RECENT_RUNS = """
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, log_id DESC) AS INTEGER) AS position, log_id, batch_id, status,
       started_at, finished_at, rows_affected, error_message
FROM import_log WHERE operation = 'IMPORT_ATTENDANCE'
ORDER BY started_at DESC, log_id DESC LIMIT 10
"""

BATCH_PROFILE = """
WITH s AS (
  SELECT p.batch_id, p.loaded_at, u.user_id, p.punch_at, p.device_id, upper(trim(p.direction)) AS dn,
         CASE WHEN u.user_id IS NULL THEN 'unknown_user'
              WHEN upper(trim(p.direction)) NOT IN ('IN', 'OUT') THEN 'bad_direction' END AS reason
  FROM punch_raw p LEFT JOIN dim_user u ON u.external_ref = p.user_external_ref)
SELECT batch_id, count(*) AS staged_rows, count(*) FILTER (WHERE reason = 'unknown_user') AS unknown_user_rows,
       count(*) FILTER (WHERE reason = 'bad_direction') AS bad_direction_rows,
       count(*) FILTER (WHERE reason IS NULL) AS accepted_rows,
       count(DISTINCT CASE WHEN reason IS NULL THEN (user_id, punch_at, device_id, dn) END) AS distinct_events,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM s GROUP BY batch_id
"""

DUPLICATE_EMAILS = """
SELECT email, count(*) AS dup_count FROM dim_user GROUP BY email HAVING count(*) > 1
ORDER BY dup_count DESC, email ASC NULLS FIRST LIMIT 100
"""

DUPLICATE_EMAILS_CASELESS = """
SELECT rtrim(lower(email), ' ') AS email_key, count(*) AS dup_count FROM dim_user GROUP BY 1 HAVING count(*) > 1
ORDER BY dup_count DESC, email_key ASC NULLS FIRST LIMIT 100
"""

DUPLICATE_STAGED_EVENTS = """
SELECT user_external_ref, punch_at, device_id, direction, count(*) AS dup_count
FROM punch_raw GROUP BY user_external_ref, punch_at, device_id, direction HAVING count(*) > 1
ORDER BY dup_count DESC, user_external_ref, punch_at, device_id, direction LIMIT 100
"""


def _orphans(child: str, fk: str, parent: str, pk: str) -> str:
    return f"""
SELECT {fk} AS orphan_value, count(*) AS row_count FROM {child} c
WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})
GROUP BY {fk} ORDER BY row_count DESC, orphan_value ASC NULLS FIRST LIMIT 100
"""


ORPHAN_USER_PROGRAMS = _orphans("dim_user", "program_id", "dim_program", "program_id")
ORPHAN_INVOICE_USERS = _orphans("fact_invoice", "user_id", "dim_user", "user_id")
ORPHAN_PAYMENT_INVOICES = _orphans("fact_payment", "invoice_id", "fact_invoice", "invoice_id")
ORPHAN_STAGED_CARDS = _orphans("punch_raw", "user_external_ref", "dim_user", "external_ref")


def _rules(tbl: str, not_null, lengths, checks, pk, unique, fks) -> str:
    parts = [f"SELECT 'not_null:{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {tbl}" for c in not_null]
    parts += [
        f"SELECT 'max_length:{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {tbl}" for c, n in lengths
    ]
    parts += [f"SELECT 'check:{name}', count(*) FILTER (WHERE NOT ({cond})) FROM {tbl}" for name, cond in checks]
    if pk:
        parts.append(
            f"SELECT 'primary_key:{pk}', count(*) FROM {tbl} t WHERE {pk} IS NULL "
            f"OR {pk} IN (SELECT {pk} FROM {tbl} GROUP BY {pk} HAVING count(*) > 1)"
        )
    for u in unique:
        parts.append(
            f"SELECT 'unique:{u}', count(*) FROM {tbl} WHERE {u} IN "
            f"(SELECT {u} FROM {tbl} WHERE {u} IS NOT NULL GROUP BY {u} HAVING count(*) > 1)"
        )
    for c, ptbl, pcol in fks:
        parts.append(
            f"SELECT 'foreign_key:{c}', count(*) FROM {tbl} t WHERE {c} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {ptbl} p WHERE p.{pcol} = t.{c})"
        )
    return "SELECT rule, CAST(violations AS BIGINT) AS violations FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


USER_RULE_BREACHES = _rules(
    "dim_user",
    ["user_id", "external_ref", "full_name", "role", "joined_on", "is_active", "created_at", "updated_at"],
    [("external_ref", 64), ("full_name", 200), ("role", 20), ("email", 200), ("phone", 20)],
    [], "user_id", ["external_ref"], [("program_id", "dim_program", "program_id")],
)
INVOICE_RULE_BREACHES = _rules(
    "fact_invoice",
    ["invoice_id", "user_id", "invoice_no", "invoice_date", "due_date", "amount", "balance", "status", "created_at",
     "updated_at"],
    [("invoice_no", 40), ("status", 20)],
    [("amount_non_negative", "coalesce(amount >= 0, true)")], "invoice_id", ["invoice_no"],
    [("user_id", "dim_user", "user_id")],
)
PAYMENT_RULE_BREACHES = _rules(
    "fact_payment",
    ["payment_id", "invoice_id", "paid_at", "amount", "method", "created_at"],
    [("method", 20), ("reference_no", 80)],
    [("amount_positive", "coalesce(amount > 0, true)")], "payment_id", [],
    [("invoice_id", "fact_invoice", "invoice_id")],
)
STAGED_PUNCH_RULE_BREACHES = _rules(
    "punch_raw",
    ["stg_id", "batch_id", "user_external_ref", "punch_at", "device_id", "direction", "loaded_at"],
    [("batch_id", 64), ("user_external_ref", 64), ("device_id", 64), ("direction", 10)],
    [], "stg_id", [], [],
)

DAILY_STATUS_COUNTS = _DAILY + """
SELECT attendance_date, count(*) AS rows, count(*) FILTER (WHERE status = 'present') AS present,
       count(*) FILTER (WHERE status = 'late') AS late, count(*) FILTER (WHERE status = 'half-day') AS half_day,
       count(*) FILTER (WHERE status = 'absent') AS absent
FROM daily GROUP BY attendance_date
"""

COLLECTION_RATE_BY_PROGRAM = """
WITH s AS (
  SELECT p.program_code, CAST(sum(i.amount) AS DECIMAL(28,2)) AS invoiced,
         CAST(sum(i.amount - i.balance) AS DECIMAL(28,2)) AS collected, CAST(sum(i.balance) AS DECIMAL(28,2)) AS outstanding_balance
  FROM fact_invoice i LEFT JOIN dim_user u ON u.user_id = i.user_id LEFT JOIN dim_program p ON p.program_id = u.program_id
  WHERE i.invoice_date BETWEEN DATE '2025-08-01' AND DATE '2026-07-31'
  GROUP BY p.program_code)
SELECT program_code, invoiced, collected, outstanding_balance,
       """ + _pct_or_zero(_CENTS.format(x="collected"), _CENTS.format(x="invoiced")) + """ AS collection_pct
FROM s
"""

ACCOUNT_STATEMENTS = """
WITH entries AS (
  SELECT user_id, 'invoice' AS entry_type, invoice_id AS entry_id, invoice_date AS entry_date, amount FROM fact_invoice
  UNION ALL
  SELECT i.user_id, 'payment', p.payment_id, CAST(p.paid_at AS DATE), CAST(-p.amount AS DECIMAL(18,2))
  FROM fact_payment p JOIN (SELECT invoice_id, min(user_id) AS user_id FROM fact_invoice GROUP BY invoice_id) i USING (invoice_id))
SELECT *, CAST(coalesce(sum(amount) OVER (
         PARTITION BY user_id ORDER BY entry_date NULLS FIRST, entry_type, entry_id NULLS FIRST), 0) AS DECIMAL(28,2)) AS balance_after
FROM entries
"""

_VISITS = "WITH RECURSIVE" + _IMPORT_CTES + """,
pairs AS (
  SELECT *, lead(punch_at) OVER w AS next_at, lead(device_id) OVER w AS next_device, lead(direction) OVER w AS next_direction
  FROM facts WINDOW w AS (PARTITION BY user_id ORDER BY punch_at, direction, device_id)),
visits AS (
  SELECT user_id, punch_at AS in_at, next_at AS out_at, device_id AS in_device, next_device AS out_device,
         CAST(date_diff('minute', punch_at, next_at) AS INT) AS duration_minutes
  FROM pairs WHERE direction = 'IN' AND next_direction = 'OUT')
"""

CAMPUS_VISITS = _VISITS + "SELECT * FROM visits"

# A visit is counted at each moment when another begins, and at each midnight it spans: a peak is at one of these.
PEAK_OCCUPANCY = _VISITS + """,
moments AS (
  SELECT DISTINCT in_at AS moment FROM visits
  UNION SELECT unnest(generate_series(date_trunc('day', min(in_at)), max(out_at), INTERVAL 1 DAY)) FROM visits),
moves AS (
  SELECT in_at AS moment, 1 AS n FROM visits WHERE out_at > in_at UNION ALL
  SELECT out_at, -1 FROM visits WHERE out_at > in_at UNION ALL SELECT moment, 0 FROM moments),
levels AS (SELECT DISTINCT moment, sum(n) OVER (ORDER BY moment RANGE UNBOUNDED PRECEDING) AS level FROM moves)
SELECT CAST(moment AS DATE) AS visit_date, CAST(max(level) AS BIGINT) AS peak_visits, arg_min(moment, (-level, moment)) AS peak_at
FROM levels WHERE moment IN (SELECT moment FROM moments) GROUP BY 1 HAVING max(level) > 0
"""

ABSENCE_STREAKS = _DAILY + """,
working AS (
  SELECT d, row_number() OVER (ORDER BY d) AS no FROM days
  WHERE isodow(d) < 6 AND d NOT IN (SELECT holiday_date FROM holiday WHERE holiday_date IS NOT NULL)),
missed AS (
  SELECT a.user_id, w.d, w.no, w.no - row_number() OVER (PARTITION BY a.user_id ORDER BY w.no) AS run
  FROM daily a JOIN working w ON w.d = a.attendance_date JOIN dim_user u ON u.user_id = a.user_id
  WHERE a.status = 'absent' AND u.is_active AND w.d >= u.joined_on),
runs AS (SELECT user_id, run, count(*) AS n, min(d) AS a, max(d) AS b, max(no) AS last_no FROM missed GROUP BY user_id, run)
SELECT user_id, CAST(max(n) AS INT) AS streak_days, arg_min(a, (-n, run)) AS first_day, arg_min(b, (-n, run)) AS last_day,
       CAST(max(CASE WHEN last_no = (SELECT max(no) FROM working) THEN n ELSE 0 END) AS INT) AS current_streak_days
FROM runs GROUP BY user_id
"""


def _reference(name: str, child: str, fk: str, parent: str, pk: str, text: bool) -> str:
    near = f"rtrim(lower(c.{fk}), ' ') IN (SELECT rtrim(lower({pk}), ' ') FROM {parent})" if text else "exact"
    return f"""
SELECT '{name}' AS reference, count(*) AS checked_rows, count(*) FILTER (NOT exact) AS orphan_rows,
       count(DISTINCT v) FILTER (NOT exact) AS orphan_values, count(*) FILTER (NOT near) AS orphan_rows_caseless
FROM (SELECT v, exact, {near} AS near
      FROM (SELECT *, {fk} AS v, {fk} IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL) AS exact FROM {child}) c
      WHERE v IS NOT NULL)
"""


REFERENCE_SUMMARY = "WITH" + _SNAPSHOT_ELEMENTS + "UNION ALL".join([
    _reference("dim_user.program_id", "dim_user", "program_id", "dim_program", "program_id", False),
    _reference("fact_invoice.user_id", "fact_invoice", "user_id", "dim_user", "user_id", False),
    _reference("fact_payment.invoice_id", "fact_payment", "invoice_id", "fact_invoice", "invoice_id", False),
    _reference("punch_raw.user_external_ref", "punch_raw", "user_external_ref", "dim_user", "external_ref", True),
    _reference("snapshot_feed.external_ref", "snaps", "external_ref", "dim_user", "external_ref", True),
    _reference("snapshot_feed.program_code", "snaps", "program_code", "dim_program", "program_code", True),
])

RECOVERED_PUNCHES = "WITH RECURSIVE" + _IMPORT_CTES + """,
near AS (
  SELECT rtrim(lower(external_ref), ' ') AS card, min(user_id) AS user_id FROM dim_user
  WHERE external_ref IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
valid AS (
  SELECT p.* REPLACE (upper(trim(p.direction)) AS direction) FROM punch_raw p SEMI JOIN todo USING (batch_id)
  WHERE upper(trim(p.direction)) IN ('IN', 'OUT')),
known AS (
  SELECT u.user_id, v.*, TRUE AS exact FROM valid v JOIN dim_user u ON u.external_ref = v.user_external_ref
  UNION ALL
  SELECT n.user_id, v.*, FALSE FROM valid v JOIN near n ON n.card = rtrim(lower(v.user_external_ref), ' ')
  WHERE NOT EXISTS (SELECT 1 FROM dim_user u WHERE u.external_ref = v.user_external_ref))
SELECT user_id, punch_at, device_id, direction, arg_min(batch_id, stg_id) AS batch_id,
       CASE WHEN bool_or(exact) THEN 'failed_upload' ELSE 'card_spelling' END AS cause
FROM known k ANTI JOIN facts USING (user_id, punch_at, device_id, direction)
GROUP BY user_id, punch_at, device_id, direction
"""


def _judged(tbl: str, not_null, lengths, checks, pk, unique, fks) -> str:
    """The rows of a table with the sorted names of the rules they break."""
    repeated = lambda c: f"{c} IN (SELECT {c} FROM {tbl} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    rules = [(f"not_null:{c}", f"{c} IS NULL") for c in not_null]
    rules += [(f"max_length:{c}", f"length({c}) > {n}") for c, n in lengths]
    rules += [(f"check:{name}", f"NOT ({cond})") for name, cond in checks]
    rules += [(f"primary_key:{pk}", f"{pk} IS NULL OR {repeated(pk)}")]
    rules += [(f"unique:{c}", repeated(c)) for c in unique]
    rules += [(f"foreign_key:{c}", f"{c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)") for c, p, k in fks]
    names = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules)
    return f"SELECT *, list_sort(list_filter([{names}], lambda x: x IS NOT NULL)) AS broken_rules FROM {tbl}"


REJECTED_BY_RULES = f"""
WITH users AS MATERIALIZED ({_judged(
    "dim_user",
    ["user_id", "external_ref", "full_name", "role", "joined_on", "is_active", "created_at", "updated_at"],
    [("external_ref", 64), ("full_name", 200), ("role", 20), ("email", 200), ("phone", 20)],
    [], "user_id", ["external_ref"], [("program_id", "dim_program", "program_id")],
)}),
good_users AS (SELECT user_id FROM users WHERE len(broken_rules) = 0),
invoices AS MATERIALIZED ({_judged(
    "fact_invoice",
    ["invoice_id", "user_id", "invoice_no", "invoice_date", "due_date", "amount", "balance", "status", "created_at", "updated_at"],
    [("invoice_no", 40), ("status", 20)],
    [("amount_non_negative", "coalesce(amount >= 0, true)")], "invoice_id", ["invoice_no"], [("user_id", "good_users", "user_id")],
)}),
good_invoices AS (SELECT invoice_id FROM invoices WHERE len(broken_rules) = 0),
payments AS ({_judged(
    "fact_payment",
    ["payment_id", "invoice_id", "paid_at", "amount", "method", "created_at"],
    [("method", 20), ("reference_no", 80)],
    [("amount_positive", "coalesce(amount > 0, true)")], "payment_id", [], [("invoice_id", "good_invoices", "invoice_id")],
)})
SELECT 'dim_user' AS table_name, user_id AS row_id, broken_rules FROM users WHERE len(broken_rules) > 0
UNION ALL SELECT 'fact_invoice', invoice_id, broken_rules FROM invoices WHERE len(broken_rules) > 0
UNION ALL SELECT 'fact_payment', payment_id, broken_rules FROM payments WHERE len(broken_rules) > 0
"""

RECEIVABLES_AT_MONTH_ENDS = """
WITH ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM generate_series(TIMESTAMP '2025-08-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) t(m)),
later AS (
  SELECT month_end, invoice_id, sum(amount) AS paid FROM fact_payment JOIN ends ON paid_at >= month_end + INTERVAL 1 DAY
  GROUP BY month_end, invoice_id),
owed AS (
  SELECT e.month_end, date_diff('day', i.due_date, e.month_end) AS days, i.balance + coalesce(l.paid, 0) AS balance
  FROM fact_invoice i JOIN ends e ON i.invoice_date <= e.month_end
  LEFT JOIN later l ON l.month_end = e.month_end AND l.invoice_id = i.invoice_id)
SELECT month_end, CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       count(*) AS invoice_count, CAST(sum(balance) AS DECIMAL(28,2)) AS outstanding
FROM owed WHERE balance > 0 GROUP BY ALL
"""

OVERDUE_WORKLIST = """
WITH working AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM holiday WHERE holiday_date IS NOT NULL)),
due AS (
  SELECT due_date, count(day) AS days
  FROM (SELECT DISTINCT due_date FROM fact_invoice) LEFT JOIN working ON day > due_date AND day <= DATE '2026-07-31' GROUP BY due_date),
users AS (SELECT user_id, min(joined_on) AS joined_on FROM dim_user GROUP BY user_id)
SELECT i.invoice_id, i.user_id, i.due_date, i.balance, CAST(d.days AS INTEGER) AS business_days_overdue,
       CAST(year(DATE '2026-07-31') - year(joined_on)
            - CASE WHEN joined_on + to_years(CAST(year(DATE '2026-07-31') - year(joined_on) AS INTEGER)) > DATE '2026-07-31'
                   THEN 1 ELSE 0 END AS INTEGER) AS tenure_years
FROM fact_invoice i JOIN due d ON d.due_date = i.due_date LEFT JOIN users u ON u.user_id = i.user_id
WHERE i.balance > 0 AND i.due_date < DATE '2026-07-31'
"""
