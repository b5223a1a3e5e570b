"""Log-line and chunk-transfer jobs over the static tables: each takes ``(spark, base_dir)``.

These are the batch forms of the streaming jobs in ``shiftaudit.streaming``;
both follow the same rules, so a stream that has read the whole table ends in
the state these jobs compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftaudit.operators import chunks as CH
from shiftaudit.operators import logs as LG
from shiftaudit.operators.registry import client_names
from shiftaudit.sources.tables import Tables


def _matches(spark, base_dir) -> DataFrame:
    t = Tables(spark, base_dir)
    return LG.client_matches(t.log_lines, client_names(t.hub_companies))


def log_severity(spark, base_dir) -> DataFrame:
    """Severity of each log line from its markers."""
    return LG.log_severity(Tables(spark, base_dir).log_lines)


def log_client_matches(spark, base_dir) -> DataFrame:
    """Which clients each log line names."""
    return _matches(spark, base_dir).select("event_id", "run_id", "companyid")


def audit_run_failures(spark, base_dir) -> DataFrame:
    """Which clients broke an audit run, with the first message and the run's exit code."""
    t = Tables(spark, base_dir)
    return LG.run_failures(t.log_lines, client_names(t.hub_companies))


def client_flags(spark, base_dir) -> DataFrame:
    """Per run and client: extraction flags and readiness."""
    return LG.client_flags(_matches(spark, base_dir))


def client_status(spark, base_dir) -> DataFrame:
    """Current status of each client in each run."""
    return LG.client_status(_matches(spark, base_dir))


def status_summary(spark, base_dir) -> DataFrame:
    """Per run: completed, failed, processing and waiting clients."""
    return LG.status_summary(LG.client_status(_matches(spark, base_dir)))


def chunk_session_assembly(spark, base_dir) -> DataFrame:
    """Assembled exports of the chunked transfer sessions."""
    return CH.assemble(Tables(spark, base_dir).chunk_messages)


def chunk_rejects(spark, base_dir) -> DataFrame:
    """Transfer messages without a live session, and unfinished sessions."""
    return CH.rejects(Tables(spark, base_dir).chunk_messages)


# --------------------------------------------------------------------- equivalent SQL

_LINES = """
names AS (SELECT companyid, arg_min(companyname, hub) AS companyname FROM hub_companies
          WHERE companyname IS NOT NULL GROUP BY 1),
lines AS (SELECT DISTINCT ON (event_id) * FROM log_lines ORDER BY event_id),
m AS (SELECT l.event_id, l.run_id, l.type, l.text, n.companyid FROM lines l JOIN names n ON contains(l.text, n.companyname)),
f AS (SELECT run_id, companyid,
             min(CASE WHEN contains(text, 'Portal data extracted') OR contains(text, 'Report data extracted')
                        OR (contains(text, '✅') AND contains(text, 'rows extracted') AND NOT contains(text, 'Hours query'))
                      THEN event_id END) AS fp,
             min(CASE WHEN contains(text, 'Hours query completed') OR contains(text, 'DB data extracted successfully')
                        OR contains(text, 'DB extraction skipped') OR contains(text, 'DB extraction attempt completed')
                      THEN event_id END) AS fd
      FROM m GROUP BY 1, 2)"""

_STATUS = f"""{_LINES},
s AS (SELECT m.*, f.fp, f.fd,
        CASE WHEN m.type = 'error' OR contains(m.text, '❌') OR contains(m.text, 'Failed') OR contains(m.text, 'Error')
                  OR contains(m.text, 'failed') THEN 'failed'
             WHEN (contains(m.text, '✅') OR contains(m.text, 'completed') OR contains(m.text, 'Completed'))
                  AND NOT coalesce(f.fp <= m.event_id AND f.fd <= m.event_id, false) THEN 'processing'
             WHEN contains(m.text, '🔄') OR contains(m.text, 'Starting') OR contains(m.text, 'Processing')
                  OR contains(m.text, 'Executing') THEN 'processing' END AS st
      FROM m JOIN f USING (run_id, companyid)),
g AS (SELECT run_id, companyid, arg_max(st, event_id) FILTER (WHERE st IS NOT NULL) AS last_set,
             arg_max(text, event_id) FILTER (WHERE st IS NOT NULL) AS message,
             bool_or(fp IS NOT NULL AND fd IS NOT NULL) AS ready
      FROM s GROUP BY 1, 2),
cs AS (SELECT run_id, companyid,
              CASE WHEN ready AND coalesce(last_set <> 'failed', true) THEN 'ready'
                   WHEN last_set IS NULL THEN 'waiting' ELSE last_set END AS status, message FROM g)"""

LOG_SEVERITY_SQL = """
WITH lines AS (SELECT DISTINCT ON (event_id) * FROM log_lines ORDER BY event_id),
t AS (SELECT event_id, run_id, type, regexp_replace(text, '^[\\s\\x{00A0}\\x{FEFF}]+|[\\s\\x{00A0}\\x{FEFF}]+$', '', 'g') AS tx FROM lines)
SELECT event_id, run_id,
  CASE WHEN type = 'error' OR contains(tx, '❌') OR contains(tx, 'ERROR') THEN 'error'
       WHEN contains(tx, '✅') OR contains(tx, 'SUCCESS') THEN 'success'
       WHEN contains(tx, '⚠️') OR contains(tx, 'WARNING') THEN 'warning'
       WHEN contains(tx, 'ℹ️') OR contains(tx, 'INFO') THEN 'info' ELSE 'plain' END AS severity
FROM t"""

LOG_CLIENT_MATCHES_SQL = f"WITH {_LINES} SELECT DISTINCT event_id, run_id, companyid FROM m"

CLIENT_FLAGS_SQL = f"""WITH {_LINES}
SELECT run_id, companyid, fp IS NOT NULL AS portal_extracted, fd IS NOT NULL AS db_extracted,
       fp IS NOT NULL AND fd IS NOT NULL AS ready,
       CASE WHEN fp IS NOT NULL AND fd IS NOT NULL THEN greatest(fp, fd) END AS ready_event_id
FROM f"""

CLIENT_STATUS_SQL = f"WITH {_STATUS} SELECT * FROM cs"

STATUS_SUMMARY_SQL = f"""WITH {_STATUS}
SELECT run_id, count(*) FILTER (WHERE status = 'ready') AS completed, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'processing') AS processing,
       count(*) FILTER (WHERE status NOT IN ('ready', 'failed', 'processing')) AS waiting, count(*) AS total,
       CAST(count(*) FILTER (WHERE status = 'ready') AS VARCHAR) || '/' || CAST(count(*) AS VARCHAR) || ' completed' AS label
FROM cs GROUP BY 1"""

_CHUNKS = """
msg AS (SELECT DISTINCT ON (message_id) * FROM chunk_messages ORDER BY message_id),
o AS (SELECT *,
        max(CASE WHEN msg_type = 'start' THEN struct_pack(ts := received_at, id := message_id) END)
          OVER (PARTITION BY session_id ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opening
      FROM msg),
e AS (SELECT *, opening IS NOT NULL AND epoch(received_at) - epoch(opening.ts) > 1800 AS expired FROM o),
c AS (SELECT *, min(CASE WHEN msg_type = 'finalize' AND opening IS NOT NULL AND NOT expired
                         THEN struct_pack(t := received_at, id := message_id) END)
                  OVER (PARTITION BY session_id, opening) AS close FROM e),
k AS (SELECT *, struct_pack(t := received_at, id := message_id) AS ord FROM c),
r AS (SELECT *,
        msg_type = 'chunk' AND opening IS NOT NULL AND NOT expired AND (close IS NULL OR ord < close) AS acc_chunk,
        msg_type = 'finalize' AND close IS NOT NULL AND ord = close AS emitting FROM k)"""

CHUNK_SESSION_ASSEMBLY_SQL = f"""WITH {_CHUNKS},
st AS (SELECT session_id, struct_pack(ts := received_at, id := message_id) AS opening, client_name, client_id, headers,
              total_rows, received_at AS started_at FROM r WHERE msg_type = 'start'),
fi AS (SELECT session_id, opening, message_id AS finalize_message_id, received_at AS finalized_at FROM r WHERE emitting),
ch AS (SELECT session_id, opening, flatten(list(coalesce(rows, []) ORDER BY received_at, message_id)) AS rows
       FROM r WHERE acc_chunk GROUP BY 1, 2)
SELECT fi.session_id, fi.finalize_message_id, st.client_name, st.client_id, st.headers, st.total_rows,
       CAST(len(coalesce(ch.rows, [])) AS BIGINT) AS row_count, len(coalesce(ch.rows, [])) = st.total_rows AS complete,
       coalesce(ch.rows, []) AS rows, st.started_at, fi.finalized_at,
       round((epoch_us(fi.finalized_at) - epoch_us(st.started_at)) / 1e6, 2) AS transfer_seconds
FROM fi JOIN st USING (session_id, opening) LEFT JOIN ch USING (session_id, opening)"""

CHUNK_REJECTS_SQL = f"""WITH {_CHUNKS},
lt AS (SELECT max(received_at) AS t FROM chunk_messages),
ls AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC, message_id DESC) AS rn
       FROM r WHERE msg_type = 'start')
SELECT message_id, session_id, msg_type,
  CASE WHEN opening IS NULL THEN 'not started'
       WHEN close IS NOT NULL AND ord > close THEN 'after finalize'
       WHEN expired THEN 'expired' ELSE 'not started' END AS reason
FROM r WHERE msg_type <> 'start' AND NOT acc_chunk AND NOT emitting
UNION ALL
SELECT message_id, session_id, msg_type,
  CASE WHEN epoch(lt.t) - epoch(received_at) > 1800 THEN 'abandoned' ELSE 'open' END
FROM ls, lt WHERE rn = 1 AND close IS NULL"""


# --------------------------------------------------------------------- streaming forms

def log_archive(spark, base_dir) -> DataFrame:
    """Every distinct log line with severity, appended by the log stream."""
    from shiftaudit.streaming.log_streams import log_archive as run
    return run(spark, base_dir)


def stream_client_ready(spark, base_dir) -> DataFrame:
    """Readiness events emitted once per (run, client) by the log stream."""
    from shiftaudit.streaming.log_streams import stream_client_ready as run
    return run(spark, base_dir)


def stream_client_status(spark, base_dir) -> DataFrame:
    """Final status table per (run, client) maintained by the log stream."""
    from shiftaudit.streaming.log_streams import stream_client_status as run
    return run(spark, base_dir)


def stream_chunk_assembly(spark, base_dir) -> DataFrame:
    """Transfer sessions assembled by the message stream, each emitted once."""
    from shiftaudit.streaming.chunk_sessions import stream_chunk_assembly as run
    return run(spark, base_dir)
