"""Reference SQL for the queries, written independently of the Spark code.

Each constant is one standalone DuckDB query over the input tables registered
as views under their own names (raw_posts, scored_posts, gate_changelog,
score_snapshots, sentiment_lexicon, labelled_sentences, documents). Tests run
both and compare. The author gate is a recursive CTE stepping through each
author's posts one at a time, a separate formulation of the same recurrence.
"""

from __future__ import annotations

# Whitespace characters of the sentence splitter: space, tab, CR, LF.
_WS = "' ' || chr(9) || chr(13) || chr(10)"

_LEXICON = f"""lex AS (
    SELECT lower(trim(term, {_WS})) AS term, sum(weight)::INTEGER AS weight
    FROM sentiment_lexicon GROUP BY 1
)"""


def _text_ctes(source: str, text: str, key: str) -> str:
    """CTEs sentences(rid, position, sentence) and text_scores(rid, sentences, score) over ``source``."""
    return f"""split_src AS (
    SELECT {key} AS rid, regexp_split_to_array({text}, '[.!?]+[ \\t\\r\\n]+|\\n+') AS parts
    FROM {source} WHERE {text} IS NOT NULL
),
raw_pieces AS (
    SELECT rid, trim(unnest(parts), {_WS}) AS piece, generate_subscripts(parts, 1) AS idx FROM split_src
),
sentences AS (
    SELECT rid, row_number() OVER (PARTITION BY rid ORDER BY idx) AS position, piece AS sentence
    FROM raw_pieces WHERE regexp_matches(piece, '[\\p{{L}}\\p{{Nd}}]')
),
sentence_tokens AS (
    SELECT rid, position, lower(unnest(regexp_extract_all(sentence, '\\p{{L}}+'))) AS tok FROM sentences
),
sentence_values AS (
    SELECT s.rid, s.position, greatest(-2, least(2, coalesce(sum(l.weight), 0)))::INTEGER AS value
    FROM sentences s
    LEFT JOIN sentence_tokens t ON t.rid = s.rid AND t.position = s.position
    LEFT JOIN lex l ON l.term = t.tok
    GROUP BY s.rid, s.position
),
text_scores AS (
    SELECT rid, count(*)::INTEGER AS sentences, avg(value)::DOUBLE AS score FROM sentence_values GROUP BY rid
)"""


_NARROW = """narrow AS (
    SELECT row_number() OVER () AS rid, Id AS post_id, CreatedAt AS created_at, Text AS text,
           "User".Id AS user_id, "User".Name AS user_name, "User".FollowersCount AS followers,
           topic, kafka_partition, kafka_offset, ingested_at
    FROM raw_posts
)"""

_VALID = "(post_id IS NOT NULL AND text IS NOT NULL AND user_id IS NOT NULL AND user_name IS NOT NULL " \
         "AND created_at IS NOT NULL)"

_ERROR = """CASE WHEN post_id IS NULL THEN 'missing required field Id'
     WHEN text IS NULL THEN 'missing required field Text'
     WHEN user_id IS NULL THEN 'missing required field User.Id'
     WHEN user_name IS NULL THEN 'missing required field User.Name'
     WHEN created_at IS NULL THEN 'missing required field CreatedAt' END"""

_CREATION_ORDER = "created_at, post_id, ingested_at, topic, kafka_partition, kafka_offset"
_ARRIVAL_ORDER = "ingested_at, topic, kafka_partition, kafka_offset"


def _scored_raw(order: str) -> str:
    return f"""{_NARROW},
{_LEXICON},
{_text_ctes("narrow", "text", "rid")},
scored AS (
    SELECT n.*, coalesce(ts.sentences, 0)::INTEGER AS sentences, ts.score, {_VALID} AS valid
    FROM narrow n LEFT JOIN text_scores ts USING (rid)
),
posts AS (
    SELECT *, epoch_us(created_at) AS t,
           row_number() OVER (PARTITION BY user_id ORDER BY {order}) AS rn
    FROM scored WHERE valid AND score IS NOT NULL
)"""


_SCORED_RAW = _scored_raw(_CREATION_ORDER)

# The coded gate: count, oldest time and bias per author, reset of count and oldest after a flag.
def _gate(order: str, seeded: bool = False) -> str:
    """The gate CTEs; ``seeded`` starts authors from the state restored from the gate change log."""
    seeds = f"seeds AS ({RESTORE_GATE_STATE_SQL})," if seeded else ""
    if seeded:
        first = """FROM posts p LEFT JOIN seeds s USING (user_id),
    LATERAL (SELECT coalesce(s.recent_posts, 0) + 1 AS cnt,
                    CASE WHEN s.oldest_at IS NULL THEN p.t ELSE least(epoch_us(s.oldest_at), p.t) END AS oldest,
                    coalesce(s.bias, 0.0::DOUBLE) + p.score / 5.0::DOUBLE AS bias) x
    WHERE p.rn = 1"""
    else:
        first = """FROM posts p,
    LATERAL (SELECT 1::BIGINT AS cnt, p.t AS oldest, p.score / 5.0::DOUBLE AS bias) x
    WHERE p.rn = 1"""
    return f"""WITH RECURSIVE {_scored_raw(order)},
{seeds}
gate AS (
    SELECT p.user_id, p.rn, x.cnt::BIGINT AS cnt, x.oldest, x.bias,
           (x.cnt >= 5 AND x.oldest >= p.t - 86400000000 AND (x.bias <= -1 OR x.bias >= 1)) AS flagged
    {first}
    UNION ALL
    SELECT p.user_id, p.rn, x.cnt, x.oldest, x.bias,
           (x.cnt >= 5 AND x.oldest >= p.t - 86400000000 AND (x.bias <= -1 OR x.bias >= 1)) AS flagged
    FROM gate g
    JOIN posts p ON p.user_id = g.user_id AND p.rn = g.rn + 1,
    LATERAL (SELECT CASE WHEN g.flagged THEN 1 ELSE g.cnt + 1 END AS cnt,
                    CASE WHEN g.flagged THEN p.t ELSE least(g.oldest, p.t) END AS oldest,
                    g.bias + p.score / 5.0::DOUBLE AS bias) x
),
gated AS (
    SELECT p.*, g.cnt AS window_posts, make_timestamp(g.oldest) AS window_oldest_at, g.bias, g.flagged,
           CASE WHEN g.flagged THEN 0 ELSE g.cnt END::BIGINT AS recent_posts,
           CASE WHEN g.flagged THEN NULL ELSE make_timestamp(g.oldest) END AS oldest_at
    FROM posts p JOIN gate g USING (user_id, rn)
)"""


_GATE = _gate(_CREATION_ORDER)

_GATE_COLS = "topic, kafka_partition, kafka_offset, post_id, user_id, created_at, score, bias, recent_posts, flagged"
_ACCEPTED_COLS = ("created_at, post_id, text, user_id, user_name, followers, score, topic, kafka_partition, "
                  "kafka_offset")

NARROW_POSTS_SQL = f"""WITH {_NARROW}
SELECT post_id, created_at, text, user_id, user_name, followers, topic, kafka_partition, kafka_offset, ingested_at
FROM narrow"""

VALIDATE_POSTS_SQL = f"""WITH {_NARROW}
SELECT topic, kafka_partition, kafka_offset, post_id, {_VALID} AS valid, {_ERROR} AS error FROM narrow"""

SPLIT_FAILURES_SQL = f"""WITH {_NARROW}
SELECT post_id, created_at, text, user_id, user_name, followers, topic, kafka_partition, kafka_offset, ingested_at,
       CASE WHEN {_VALID} THEN 'valid' ELSE 'failed' END AS branch
FROM narrow"""

SPLIT_SENTENCES_SQL = f"""WITH {_NARROW},
{_LEXICON},
{_text_ctes("narrow", "text", "rid")}
SELECT n.topic, n.kafka_partition, n.kafka_offset, n.post_id, s.position::INTEGER AS position, s.sentence,
       regexp_extract_all(s.sentence, '\\p{{L}}+').list_transform(lambda x: lower(x)) AS tokens
FROM sentences s JOIN narrow n USING (rid)"""

CLASSIFY_SENTENCES_SQL = f"""WITH {_NARROW},
{_LEXICON},
{_text_ctes("narrow", "text", "rid")}
SELECT n.topic, n.kafka_partition, n.kafka_offset, n.post_id, v.position::INTEGER AS position, v.value,
       ['Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive'][v.value + 3] AS label
FROM sentence_values v JOIN narrow n USING (rid)"""

SCORE_POSTS_SQL = f"""WITH {_SCORED_RAW}
SELECT topic, kafka_partition, kafka_offset, post_id, sentences, score FROM scored"""

DROP_UNSCORED_SQL = f"""WITH {_SCORED_RAW}
SELECT post_id, created_at, text, user_id, user_name, followers, topic, kafka_partition, kafka_offset, ingested_at,
       score
FROM posts"""

KEY_BY_AUTHOR_SQL = f"""WITH {_SCORED_RAW}
SELECT user_id AS key, post_id, created_at, text, user_id, user_name, followers, topic, kafka_partition,
       kafka_offset, ingested_at, score
FROM posts"""

AUTHOR_GATE_SQL = f"""{_GATE}
SELECT {_GATE_COLS} FROM gated"""

ACCEPTED_POSTS_SQL = f"""{_GATE}
SELECT {_ACCEPTED_COLS} FROM gated WHERE NOT flagged"""

FLAGGED_POSTS_SQL = f"""{_GATE}
SELECT topic, kafka_partition, kafka_offset, post_id, user_id, user_name, created_at, text, score, bias
FROM gated WHERE flagged"""

BURST_CHECK_SQL = f"""{_GATE}
SELECT topic, kafka_partition, kafka_offset, post_id, user_id, created_at, window_posts AS recent_posts,
       window_oldest_at AS oldest_at, bias, window_posts >= 5 AS enough,
       epoch_us(window_oldest_at) >= t - 86400000000 AS fresh, (bias <= -1 OR bias >= 1) AS extreme, flagged
FROM gated"""

RUNNING_BIAS_SQL = f"""{_GATE}
SELECT topic, kafka_partition, kafka_offset, post_id, user_id, created_at, score, bias FROM gated"""

_AUTHOR_STATE = f"""{_GATE},
author_state AS (
    SELECT user_id, arg_max(recent_posts, rn) AS recent_posts, arg_max_null(oldest_at, rn) AS oldest_at,
           count(*)::BIGINT AS total_posts, arg_max(bias, rn) AS bias, arg_max(flagged, rn) AS should_ignore,
           arg_max(created_at, rn) AS last_at
    FROM gated GROUP BY user_id
)"""

AUTHOR_STATE_SQL = f"""{_AUTHOR_STATE}
SELECT user_id, recent_posts, oldest_at, total_posts, bias, should_ignore FROM author_state"""

VALID_AUTHORS_SQL = f"""{_AUTHOR_STATE}
SELECT user_id, recent_posts, oldest_at, bias FROM author_state WHERE NOT should_ignore"""

BLOCKED_AUTHORS_SQL = f"""{_AUTHOR_STATE}
SELECT count(*) FILTER (WHERE should_ignore)::BIGINT AS blocked_authors FROM author_state"""

EXEMPT_AUTHORS_SQL = f"""{_AUTHOR_STATE}
SELECT user_id, oldest_at, last_at, recent_posts, bias FROM author_state
WHERE oldest_at IS NOT NULL AND epoch_us(oldest_at) < epoch_us(last_at) - 86400000000"""

ACCEPTED_AUTHOR_AVERAGES_SQL = f"""{_GATE}
SELECT user_id, count(*)::BIGINT AS accepted_posts, sum(score) AS total_score, sum(score) / count(*) AS avg_score
FROM gated WHERE NOT flagged GROUP BY user_id"""

_OUTCOMES = f"""{_GATE},
outcomes AS (
    SELECT s.topic, s.kafka_partition, s.user_id, s.score, g.rn,
           g.flagged,
           CASE WHEN NOT s.valid THEN 'dead_letter' WHEN s.score IS NULL THEN 'unscored'
                WHEN g.flagged THEN 'flagged' ELSE 'accepted' END AS outcome
    FROM scored s LEFT JOIN gated g ON g.rid = s.rid
)"""

POST_ACCOUNTING_SQL = f"""{_OUTCOMES}
SELECT topic, kafka_partition, count(*)::BIGINT AS input_rows,
       count(*) FILTER (WHERE outcome = 'dead_letter')::BIGINT AS dead_letters,
       count(*) FILTER (WHERE outcome = 'unscored')::BIGINT AS unscored,
       count(*) FILTER (WHERE outcome = 'flagged')::BIGINT AS flagged,
       count(*) FILTER (WHERE outcome = 'accepted')::BIGINT AS accepted
FROM outcomes GROUP BY topic, kafka_partition"""

AUTHOR_FILTER_REPORT_SQL = f"""{_OUTCOMES}
SELECT user_id, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE outcome = 'dead_letter')::BIGINT AS dead_letters,
       count(*) FILTER (WHERE outcome = 'unscored')::BIGINT AS unscored,
       count(*) FILTER (WHERE outcome = 'flagged')::BIGINT AS flagged,
       count(*) FILTER (WHERE outcome = 'accepted')::BIGINT AS accepted,
       avg(score) FILTER (WHERE outcome = 'accepted') AS accepted_avg_score,
       arg_max(flagged, rn) AS should_ignore
FROM outcomes GROUP BY user_id"""

def _rolling(order: str) -> str:
    return f"""WITH {_scored_raw(order)},
w AS (
    SELECT *, count(*) OVER win AS n, min(created_at) OVER win AS oldest, sum(score) OVER win AS total
    FROM posts WINDOW win AS (PARTITION BY user_id ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT topic, kafka_partition, kafka_offset, post_id, user_id, created_at, score,
       CASE WHEN n = 5 THEN total / 5 END AS window_mean,
       (n = 5 AND epoch_us(oldest) >= t - 86400000000 AND (total >= 5 - 1e-9 OR total <= -5 + 1e-9)) AS flagged,
       text, user_name, followers
FROM w"""


_ROLLING_COLS = "topic, kafka_partition, kafka_offset, post_id, user_id, created_at, score, window_mean, flagged"

ROLLING_GATE_SQL = f"SELECT {_ROLLING_COLS} FROM ({_rolling(_CREATION_ORDER)})"

ROLLING_GATE_ACCEPTED_POSTS_SQL = f"SELECT {_ACCEPTED_COLS} FROM ({_rolling(_CREATION_ORDER)}) WHERE NOT flagged"

STREAM_ROLLING_GATE_SQL = f"SELECT {_ROLLING_COLS} FROM ({_rolling(_ARRIVAL_ORDER)})"

STREAM_AUTHOR_GATE_SQL = f"""{_gate(_ARRIVAL_ORDER)}
SELECT {_GATE_COLS} FROM gated"""

FILTER_POSTS_STREAM_SQL = f"""{_gate(_ARRIVAL_ORDER)}
SELECT {_ACCEPTED_COLS} FROM gated WHERE NOT flagged"""

GATE_RULE_COMPARISON_SQL = f"""{_GATE},
w AS (
    SELECT *, count(*) OVER win AS n, min(created_at) OVER win AS oldest5, sum(score) OVER win AS total
    FROM gated WINDOW win AS (PARTITION BY user_id ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT user_id, count(*)::BIGINT AS posts, count(*) FILTER (WHERE flagged)::BIGINT AS flagged_coded,
       count(*) FILTER (WHERE rolling)::BIGINT AS flagged_rolling,
       count(*) FILTER (WHERE flagged AND rolling)::BIGINT AS flagged_both
FROM (SELECT *, (n = 5 AND epoch_us(oldest5) >= t - 86400000000 AND (total >= 5 - 1e-9 OR total <= -5 + 1e-9))
                AS rolling FROM w)
GROUP BY user_id"""

# ---- score job ----------------------------------------------------------------------------------

_VALID_SCORED = """valid AS (
    SELECT value.user_id AS user_id, value.score AS score, coalesce(value.created_at, ingested_at) AS event_time,
           value.post_id AS post_id, topic, kafka_partition, kafka_offset
    FROM scored_posts
    WHERE value IS NOT NULL AND value.score IS NOT NULL AND NOT isnan(value.score)
)"""

EVENT_TIME_SQL = """SELECT topic, kafka_partition, kafka_offset, coalesce(value.created_at, ingested_at) AS event_time
FROM scored_posts"""

AUTHOR_TOTALS_SQL = f"""WITH {_VALID_SCORED}
SELECT user_id, count(*)::BIGINT AS total_posts, sum(score) AS total_score, max(event_time) AS last_at
FROM valid GROUP BY user_id"""

AUTHOR_SCORES_SQL = f"""WITH {_VALID_SCORED}
SELECT user_id, max(event_time) AS scored_at, count(*)::BIGINT AS total_posts, sum(score) AS total_score,
       sum(score) / count(*) AS avg_score
FROM valid GROUP BY user_id"""

CHANGED_SCORE_SNAPSHOTS_SQL = f"""WITH {_VALID_SCORED},
per_tick AS (
    SELECT user_id, (floor(epoch_us(event_time) / 60000000) + 1)::BIGINT * 60000000 AS tick_us,
           count(*) AS n, sum(score) AS s, max(event_time) AS last
    FROM valid GROUP BY ALL
)
SELECT make_timestamp(tick_us) AS tick, user_id,
       sum(n) OVER w::BIGINT AS total_posts, sum(s) OVER w AS total_score,
       (sum(s) OVER w) / (sum(n) OVER w) AS avg_score, max(last) OVER w AS last_at
FROM per_tick WINDOW w AS (PARTITION BY user_id ORDER BY tick_us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SCORE_SNAPSHOTS_SQL = f"""WITH {_VALID_SCORED},
per_tick AS (
    SELECT user_id, (floor(epoch_us(event_time) / 60000000) + 1)::BIGINT * 60000000 AS tick_us,
           count(*) AS n, sum(score) AS s, max(event_time) AS last
    FROM valid GROUP BY ALL
),
changes AS (
    SELECT user_id, tick_us, lead(tick_us) OVER (PARTITION BY user_id ORDER BY tick_us) AS next_us,
           sum(n) OVER w AS total_posts, sum(s) OVER w AS total_score, max(last) OVER w AS last_at
    FROM per_tick WINDOW w AS (PARTITION BY user_id ORDER BY tick_us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
bounds AS (SELECT (floor(epoch_us(max(event_time)) / 60000000) + 1)::BIGINT * 60000000 AS last_us FROM valid)
SELECT make_timestamp(t.tick) AS tick, c.user_id, c.total_posts::BIGINT AS total_posts, c.total_score,
       c.total_score / c.total_posts AS avg_score, c.last_at
FROM changes c, bounds b,
     LATERAL (SELECT unnest(range(c.tick_us, coalesce(c.next_us, b.last_us + 60000000), 60000000)) AS tick) t"""

READ_SCORED_POSTS_SQL = "SELECT topic, kafka_partition, kafka_offset, record_key, ingested_at, value FROM scored_posts"

# Progress at every 5-second poll: per partition, the greatest offset ingested by the poll, found by an as-of join.
INGEST_RATE_SQL = """WITH ev AS (
    SELECT topic, kafka_partition, kafka_offset, epoch_us(ingested_at) AS us FROM raw_posts
),
spans AS (
    SELECT topic, (ceil(min(us) / 5000000) * 5000000)::BIGINT AS first_poll,
           (ceil(max(us) / 5000000) * 5000000)::BIGINT AS last_poll
    FROM ev GROUP BY topic
),
polls AS (SELECT topic, unnest(range(first_poll, last_poll + 5000000, 5000000)) AS poll FROM spans),
parts AS (SELECT DISTINCT topic, kafka_partition FROM ev),
running AS (
    SELECT topic, kafka_partition, us,
           max(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY us
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
    FROM ev
),
grid AS (SELECT p.topic, p.poll, q.kafka_partition FROM polls p JOIN parts q USING (topic)),
progress AS (
    SELECT g.topic, g.poll, sum(coalesce(r.best + 1, 0))::BIGINT AS progress
    FROM grid g ASOF LEFT JOIN running r
      ON g.topic = r.topic AND g.kafka_partition = r.kafka_partition AND r.us <= g.poll
    GROUP BY g.topic, g.poll
)
SELECT topic, make_timestamp(poll) AS polled_at, progress,
       (progress - lag(progress) OVER (PARTITION BY topic ORDER BY poll)) / 5.0 AS rate
FROM progress"""

LATEST_SCORE_SQL = f"""WITH {_VALID_SCORED}
SELECT sum(score) / nullif(count(*), 0) AS score, count(DISTINCT kafka_partition)::INTEGER AS partitions_received,
       count(*)::BIGINT AS posts,
       make_timestamp((floor(epoch_us(max(event_time)) / 60000000) + 1)::BIGINT * 60000000) AS scored_at
FROM valid"""

AVERAGE_SCORE_FOR_DAYS_SQL = f"""WITH {_VALID_SCORED}
SELECT 1 AS days, TIMESTAMPTZ '2026-11-16 00:00:00+00' AS as_of, avg(score) AS avg_score, count(*)::BIGINT AS posts
FROM valid
WHERE event_time > TIMESTAMPTZ '2026-11-16 00:00:00+00' - INTERVAL 1 DAY
  AND event_time <= TIMESTAMPTZ '2026-11-16 00:00:00+00'"""

POSTS_ANALYZED_SQL = f"""WITH {_VALID_SCORED}
SELECT count(*)::BIGINT AS posts_analyzed FROM valid"""

DAILY_AUTHOR_SENTIMENT_SQL = f"""WITH {_VALID_SCORED}
SELECT user_id, (event_time AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS posts, avg(score) AS avg_score,
       min(score) AS min_score, max(score) AS max_score
FROM valid GROUP BY ALL"""

_BAND = """CASE WHEN {s} IS NULL OR isnan({s}) THEN NULL
     WHEN {s} <= -1.5 THEN 'Very negative' WHEN {s} < -0.5 THEN 'Negative'
     WHEN {s} <= 0.5 THEN 'Neutral' WHEN {s} < 1.5 THEN 'Positive' ELSE 'Very positive' END"""

LABEL_SCORES_SQL = f"""SELECT topic, kafka_partition, kafka_offset, value.post_id AS post_id, value.score AS score,
       {_BAND.format(s='value.score')} AS label
FROM scored_posts WHERE value IS NOT NULL"""

SENTIMENT_LABEL_COUNTS_SQL = f"""WITH {_VALID_SCORED}
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, {_BAND.format(s='score')} AS label, count(*)::BIGINT AS posts
FROM valid GROUP BY ALL"""

READ_SCORE_STATE_SQL = """SELECT record_key AS user_id,
       arg_max_null(value.totalTweets, (emitted_at, kafka_offset)) AS total_posts,
       arg_max_null(value.totalScore, (emitted_at, kafka_offset)) AS total_score,
       arg_max_null(value.totalAvgScore, (emitted_at, kafka_offset)) AS avg_score,
       arg_max_null(value.timeOfScore, (emitted_at, kafka_offset)) AS scored_at,
       max(emitted_at) AS emitted_at
FROM score_snapshots GROUP BY record_key"""

RESUME_AUTHOR_SCORES_SQL = f"""WITH {_VALID_SCORED},
saved AS ({READ_SCORE_STATE_SQL}),
added AS (SELECT user_id, count(*) AS n, sum(score) AS s, max(event_time) AS last FROM valid GROUP BY user_id)
SELECT coalesce(a.user_id, v.user_id) AS user_id,
       CASE WHEN v.scored_at IS NULL THEN a.last WHEN a.last IS NULL THEN v.scored_at
            ELSE greatest(v.scored_at, a.last) END AS scored_at,
       (coalesce(v.total_posts, 0) + coalesce(a.n, 0))::BIGINT AS total_posts,
       coalesce(v.total_score, 0) + coalesce(a.s, 0) AS total_score,
       (coalesce(v.total_score, 0) + coalesce(a.s, 0)) / nullif(coalesce(v.total_posts, 0) + coalesce(a.n, 0), 0)
           AS avg_score
FROM saved v FULL OUTER JOIN added a ON a.user_id = v.user_id"""

RESTORE_GATE_STATE_SQL = """WITH cur AS (
    SELECT record_key, arg_max(value, (written_at, kafka_offset)) AS v,
           bool_or(true) AS present, max((written_at, kafka_offset)) AS k
    FROM gate_changelog GROUP BY record_key
),
latest AS (
    SELECT g.record_key, g.value AS v FROM gate_changelog g
    JOIN cur c ON c.record_key = g.record_key AND (g.written_at, g.kafka_offset) = c.k
)
SELECT record_key AS user_id, v.latestTweetsTimes AS recent_times,
       coalesce(len(v.latestTweetsTimes), 0)::BIGINT AS recent_posts,
       make_timestamp(list_min(v.latestTweetsTimes) * 1000) AS oldest_at,
       v.avgLatestScore AS bias, v.shouldIgnore AS should_ignore
FROM latest WHERE v IS NOT NULL"""

RESUME_AUTHOR_GATE_SQL = f"""{_gate(_CREATION_ORDER, seeded=True)}
SELECT {_GATE_COLS} FROM gated"""

_DELIVERIES = """deliveries AS (
    SELECT topic, kafka_partition, kafka_offset, Id AS post_id FROM raw_posts
    UNION ALL
    SELECT topic, kafka_partition, kafka_offset, value.post_id AS post_id FROM scored_posts
)"""

INGEST_PROGRESS_SQL = f"""WITH {_DELIVERIES},
parts AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS nxt FROM deliveries GROUP BY ALL)
SELECT topic, count(*)::INTEGER AS partitions, sum(nxt)::BIGINT AS next_offset_sum FROM parts GROUP BY topic"""

REDELIVERY_REPORT_SQL = f"""WITH {_DELIVERIES},
per_delivery AS (
    SELECT topic, kafka_partition, kafka_offset, count(*) AS copies, any_value(post_id) AS post_id
    FROM deliveries GROUP BY ALL
),
totals AS (SELECT topic, sum(copies) AS rows, count(*) AS deliveries FROM per_delivery GROUP BY topic),
retried AS (
    SELECT topic, count(*) AS retried_posts FROM (
        SELECT topic, post_id FROM per_delivery WHERE post_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
    GROUP BY topic
)
SELECT t.topic, t.rows::BIGINT AS rows, t.deliveries::BIGINT AS deliveries,
       (t.rows - t.deliveries)::BIGINT AS replayed_rows, coalesce(r.retried_posts, 0)::BIGINT AS retried_posts
FROM totals t LEFT JOIN retried r USING (topic)"""

CLASS_TO_SCORE_SQL = """SELECT sentence_id, label,
       CASE label WHEN 'Very negative' THEN -2 WHEN 'Negative' THEN -1 WHEN 'Neutral' THEN 0
                  WHEN 'Positive' THEN 1 WHEN 'Very positive' THEN 2 END::INTEGER AS class_score,
       label IN ('Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive') AND label IS NOT NULL AS valid
FROM labelled_sentences"""

LEXICON_FROM_LABELS_SQL = """WITH train AS (
    SELECT sentence_id, text,
           CASE lower(trim(label)) WHEN 'very negative' THEN -2 WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0
                WHEN 'positive' THEN 1 WHEN 'very positive' THEN 2 END AS class_score
    FROM labelled_sentences WHERE split = 'train'
),
toks AS (
    SELECT DISTINCT sentence_id, class_score, lower(unnest(regexp_extract_all(text, '\\p{L}+'))) AS token
    FROM train WHERE class_score IS NOT NULL
)
SELECT token, count(*)::BIGINT AS sentences, avg(class_score) AS mean_class,
       round(avg(class_score))::INTEGER AS weight
FROM toks GROUP BY token HAVING count(*) >= 5"""

SCORE_DOCUMENTS_SQL = f"""WITH {_LEXICON},
{_text_ctes("documents", "text", "doc_id")}
SELECT d.doc_id, coalesce(ts.sentences, 0)::INTEGER AS sentences, ts.score
FROM documents d LEFT JOIN text_scores ts ON ts.rid = d.doc_id"""

DASHBOARD_SQL = f"""{_AUTHOR_STATE},
{_VALID_SCORED}
SELECT (SELECT avg(score) FROM valid WHERE event_time > TIMESTAMPTZ '2026-11-16 00:00:00+00' - INTERVAL 30 DAY
          AND event_time <= TIMESTAMPTZ '2026-11-16 00:00:00+00') AS avg_monthly_score,
       (SELECT avg(score) FROM valid WHERE event_time > TIMESTAMPTZ '2026-11-16 00:00:00+00' - INTERVAL 1 DAY
          AND event_time <= TIMESTAMPTZ '2026-11-16 00:00:00+00') AS avg_daily_score,
       (SELECT count(*) FROM valid)::BIGINT AS posts_analyzed,
       (SELECT count(*) FILTER (WHERE should_ignore) FROM author_state)::BIGINT AS blocked_authors,
       (SELECT sum(score) / nullif(count(*), 0) FROM valid) AS latest_score,
       (SELECT count(DISTINCT kafka_partition) FROM valid)::INTEGER AS latest_partitions_received,
       (SELECT count(*) FROM valid)::BIGINT AS latest_posts,
       (SELECT make_timestamp((floor(epoch_us(max(event_time)) / 60000000) + 1)::BIGINT * 60000000) FROM valid)
           AS latest_scored_at"""

AUTHOR_ACTIVITY_SQL = f"""WITH {_SCORED_RAW},
per_author AS (SELECT user_id, count(*)::BIGINT AS posts FROM posts GROUP BY user_id)
SELECT user_id, posts, posts / (SELECT count(*) FROM posts) AS share,
       rank() OVER (ORDER BY posts DESC)::INTEGER AS volume_rank
FROM per_author"""

ACCEPTED_DAILY_SENTIMENT_SQL = f"""{_GATE}
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS accepted_posts, avg(score) AS avg_score,
       count(DISTINCT user_id)::BIGINT AS authors
FROM gated WHERE NOT flagged GROUP BY ALL"""

# Query name -> reference SQL.
_LOG_ORDER = "emitted_at, kafka_offset, kafka_partition, topic"

COMPACT_SCORE_SNAPSHOTS_SQL = f"""WITH once AS (
    SELECT DISTINCT record_key, emitted_at, topic, kafka_partition, kafka_offset, value,
           concat_ws('|', coalesce(value.timeOfScore::VARCHAR, '-'), coalesce(value.totalTweets::VARCHAR, '-'),
                     coalesce(value.totalScore::VARCHAR, '-'), coalesce(value.totalAvgScore::VARCHAR, '-')) AS shown
    FROM score_snapshots
),
marked AS (
    SELECT *, shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY record_key ORDER BY {_LOG_ORDER}) AS fresh FROM once
),
numbered AS (
    SELECT *, sum(fresh::INTEGER) OVER (PARTITION BY record_key ORDER BY {_LOG_ORDER})::BIGINT AS period FROM marked
)
SELECT record_key AS user_id, period, min(emitted_at) AS first_at, max(emitted_at) AS last_at, count(*)::BIGINT AS snapshots,
       any_value(value).timeOfScore AS scored_at, any_value(value).totalTweets AS total_posts,
       any_value(value).totalScore AS total_score, any_value(value).totalAvgScore AS avg_score
FROM numbered GROUP BY record_key, period"""

REPAIR_SCORE_STATE_SQL = f"""WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY {_LOG_ORDER}) AS n,
           coalesce(value.totalTweets IS NOT NULL AND isfinite(value.totalScore), FALSE) AS sound FROM score_snapshots
),
latest AS (SELECT record_key, sound, value.totalTweets AS posts FROM ranked
           QUALIFY n = max(n) OVER (PARTITION BY record_key)),
kept AS (SELECT record_key, value.totalTweets AS posts, value.totalScore AS score, emitted_at FROM ranked WHERE sound
         QUALIFY n = max(n) OVER (PARTITION BY record_key))
SELECT record_key AS user_id, NOT l.sound AS poisoned, coalesce(k.posts, 0)::BIGINT AS total_posts, coalesce(k.score, 0) AS total_score,
       CASE WHEN k.posts <> 0 THEN k.score / k.posts END AS avg_score, k.emitted_at AS sound_at,
       (l.posts - coalesce(k.posts, 0))::BIGINT AS lost_posts
FROM latest l LEFT JOIN kept k USING (record_key)"""

DAILY_SCORE_REVISIONS_SQL = """WITH valid AS (
    SELECT coalesce(value.created_at, ingested_at)::DATE AS day, ingested_at::DATE AS known_on, value.score AS score FROM scored_posts
    WHERE value IS NOT NULL AND value.score IS NOT NULL AND NOT isnan(value.score)
),
pairs AS (SELECT day, known_on, count(*)::BIGINT AS new_posts FROM valid GROUP BY day, known_on),
known AS (
    SELECT p.day, p.known_on, p.new_posts, count(*)::BIGINT AS posts, avg(v.score) AS avg_score
    FROM pairs p JOIN valid v ON v.day = p.day AND v.known_on <= p.known_on GROUP BY ALL
)
SELECT *, lag(avg_score) OVER (PARTITION BY day ORDER BY known_on) AS previous_avg_score FROM known"""

LATEST_POSTS_SQL = f"""WITH {_NARROW},
once AS (SELECT * FROM narrow QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY rid) = 1),
keyed AS (SELECT *, CASE WHEN post_id IS NULL THEN rid END AS own FROM once)
SELECT post_id, created_at, text, user_id, user_name, followers, topic, kafka_partition, kafka_offset, ingested_at,
       count(*) OVER (PARTITION BY post_id, own)::BIGINT AS deliveries
FROM keyed
QUALIFY row_number() OVER (PARTITION BY post_id, own ORDER BY ingested_at DESC, topic DESC, kafka_partition DESC, kafka_offset DESC) = 1"""

COIN_DAILY_SENTIMENT_SQL = f"""{_GATE},
tags AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, upper(unnest(SymbolEntities).Text) AS coin FROM raw_posts
)
SELECT g.created_at::DATE AS day, coin, count(*)::BIGINT AS posts, count(DISTINCT user_id)::BIGINT AS authors, avg(score) AS avg_score
FROM gated g JOIN tags USING (topic, kafka_partition, kafka_offset)
WHERE NOT flagged AND coin <> '' GROUP BY ALL"""

STREAM_POSTS_TO_SCORES_SQL = f"""{_gate(_ARRIVAL_ORDER)}
SELECT user_id, max(created_at) AS scored_at, count(*)::BIGINT AS total_posts, sum(score) AS total_score, avg(score) AS avg_score
FROM gated WHERE NOT flagged GROUP BY user_id"""

REACH_WEIGHTED_SENTIMENT_SQL = """WITH valid AS (
    SELECT row_number() OVER () AS rid, value.user_id AS user_id, value.score AS score, value.followers AS followers,
           coalesce(value.created_at, ingested_at) AS t
    FROM scored_posts WHERE value IS NOT NULL AND value.score IS NOT NULL AND NOT isnan(value.score)
),
sightings AS (
    SELECT user_id, t, followers FROM valid WHERE followers >= 0
    UNION ALL SELECT "User".Id, CreatedAt, "User".FollowersCount FROM raw_posts WHERE "User".FollowersCount >= 0
),
reached AS (
    SELECT v.t::DATE AS day, v.score, CASE WHEN v.followers >= 0 THEN v.followers ELSE arg_max(s.followers, (s.t, s.followers)) END AS reach
    FROM valid v LEFT JOIN sightings s ON s.user_id = v.user_id AND s.t <= v.t GROUP BY v.rid, v.t, v.score, v.followers
)
SELECT day, count(*)::BIGINT AS posts, count(reach)::BIGINT AS reached_posts, coalesce(sum(reach), 0)::BIGINT AS reach,
       avg(score) AS avg_score, sum(score * reach) / nullif(sum(reach), 0) AS reach_avg_score
FROM reached GROUP BY day"""

# Each reply walks up until its path ends or meets itself; a circle's root is the least id on it.
REPLY_THREADS_SQL = f"""WITH RECURSIVE {_SCORED_RAW},
latest AS (
    SELECT s.post_id, s.user_id, s.score, CASE WHEN answers NOT IN (-1, s.post_id) THEN answers END AS answered
    FROM scored s JOIN (SELECT DISTINCT topic, kafka_partition, kafka_offset, InReplyToStatusId AS answers FROM raw_posts)
         USING (topic, kafka_partition, kafka_offset)
    WHERE s.post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC, topic DESC, kafka_partition DESC, kafka_offset DESC) = 1
),
climb AS (
    SELECT post_id, answered AS node, [post_id] AS path FROM latest WHERE answered IS NOT NULL
    UNION ALL
    SELECT c.post_id, l.answered, list_append(c.path, c.node) FROM climb c JOIN latest l ON l.post_id = c.node
    WHERE l.answered IS NOT NULL AND NOT list_contains(c.path, c.node)
),
ends AS (
    SELECT post_id, path, CASE WHEN list_contains(path, node) THEN list_min(path[list_position(path, node):]) ELSE node END AS root_id
    FROM climb c
    WHERE list_contains(path, node) OR NOT EXISTS (SELECT 1 FROM latest l WHERE l.post_id = c.node AND l.answered IS NOT NULL)
),
replies AS (
    SELECT post_id, root_id, coalesce(nullif(list_position(path, root_id), 0) - 1, len(path)) AS depth FROM ends WHERE root_id <> post_id
)
SELECT r.root_id, count(*)::BIGINT AS replies, max(r.depth)::INTEGER AS depth, count(DISTINCT l.user_id)::BIGINT AS authors,
       any_value(o.score) AS root_score, avg(l.score) AS reply_avg_score
FROM replies r JOIN latest l USING (post_id) LEFT JOIN latest o ON o.post_id = r.root_id
GROUP BY r.root_id"""

REFERENCE_SQL = {
    "stream_posts_to_scores": STREAM_POSTS_TO_SCORES_SQL,
    "reach_weighted_sentiment": REACH_WEIGHTED_SENTIMENT_SQL,
    "reply_threads": REPLY_THREADS_SQL,
    "latest_posts": LATEST_POSTS_SQL,
    "coin_daily_sentiment": COIN_DAILY_SENTIMENT_SQL,
    "compact_score_snapshots": COMPACT_SCORE_SNAPSHOTS_SQL,
    "repair_score_state": REPAIR_SCORE_STATE_SQL,
    "daily_score_revisions": DAILY_SCORE_REVISIONS_SQL,
    "stream_score_snapshots_by_minute": SCORE_SNAPSHOTS_SQL,
    "narrow_posts": NARROW_POSTS_SQL,
    "validate_posts": VALIDATE_POSTS_SQL,
    "split_failures": SPLIT_FAILURES_SQL,
    "split_sentences": SPLIT_SENTENCES_SQL,
    "classify_sentences": CLASSIFY_SENTENCES_SQL,
    "score_posts": SCORE_POSTS_SQL,
    "drop_unscored": DROP_UNSCORED_SQL,
    "key_by_author": KEY_BY_AUTHOR_SQL,
    "author_gate": AUTHOR_GATE_SQL,
    "accepted_posts": ACCEPTED_POSTS_SQL,
    "flagged_posts": FLAGGED_POSTS_SQL,
    "burst_check": BURST_CHECK_SQL,
    "running_bias": RUNNING_BIAS_SQL,
    "author_state": AUTHOR_STATE_SQL,
    "valid_authors": VALID_AUTHORS_SQL,
    "blocked_authors": BLOCKED_AUTHORS_SQL,
    "exempt_authors": EXEMPT_AUTHORS_SQL,
    "accepted_author_averages": ACCEPTED_AUTHOR_AVERAGES_SQL,
    "post_accounting": POST_ACCOUNTING_SQL,
    "author_filter_report": AUTHOR_FILTER_REPORT_SQL,
    "rolling_gate": ROLLING_GATE_SQL,
    "rolling_gate_accepted_posts": ROLLING_GATE_ACCEPTED_POSTS_SQL,
    "stream_rolling_gate": STREAM_ROLLING_GATE_SQL,
    "stream_author_gate": STREAM_AUTHOR_GATE_SQL,
    "filter_posts_stream": FILTER_POSTS_STREAM_SQL,
    "gate_rule_comparison": GATE_RULE_COMPARISON_SQL,
    "filter_posts_batch": ACCEPTED_POSTS_SQL,
    "write_accepted_posts": ACCEPTED_POSTS_SQL,
    "observe_flow": ACCEPTED_POSTS_SQL,
    "event_time": EVENT_TIME_SQL,
    "author_totals": AUTHOR_TOTALS_SQL,
    "author_scores": AUTHOR_SCORES_SQL,
    "author_scores_batch": AUTHOR_SCORES_SQL,
    "author_scores_stream": AUTHOR_SCORES_SQL,
    "stream_author_scores": AUTHOR_SCORES_SQL,
    "score_snapshots": SCORE_SNAPSHOTS_SQL,
    "write_score_snapshots": SCORE_SNAPSHOTS_SQL,
    "read_scored_posts": READ_SCORED_POSTS_SQL,
    "ingest_rate": INGEST_RATE_SQL,
    "changed_score_snapshots": CHANGED_SCORE_SNAPSHOTS_SQL,
    "latest_score": LATEST_SCORE_SQL,
    "average_score_for_days": AVERAGE_SCORE_FOR_DAYS_SQL,
    "posts_analyzed": POSTS_ANALYZED_SQL,
    "daily_author_sentiment": DAILY_AUTHOR_SENTIMENT_SQL,
    "label_scores": LABEL_SCORES_SQL,
    "sentiment_label_counts": SENTIMENT_LABEL_COUNTS_SQL,
    "read_score_state": READ_SCORE_STATE_SQL,
    "resume_author_scores": RESUME_AUTHOR_SCORES_SQL,
    "restore_gate_state": RESTORE_GATE_STATE_SQL,
    "resume_author_gate": RESUME_AUTHOR_GATE_SQL,
    "ingest_progress": INGEST_PROGRESS_SQL,
    "stream_ingest_progress": INGEST_PROGRESS_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "class_to_score": CLASS_TO_SCORE_SQL,
    "lexicon_from_labels": LEXICON_FROM_LABELS_SQL,
    "score_documents": SCORE_DOCUMENTS_SQL,
    "dashboard": DASHBOARD_SQL,
    "author_activity": AUTHOR_ACTIVITY_SQL,
    "accepted_daily_sentiment": ACCEPTED_DAILY_SENTIMENT_SQL,
}
