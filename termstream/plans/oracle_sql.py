"""DuckDB statements of query results, used to test the Spark queries.

Each statement reads the tables as views named after them and returns the rows the Spark query
of the same name returns.  Shared pieces (record decoding, tokenizing, the noun test) are
composed from the fragments below.
"""

from __future__ import annotations

# Parsed-profile word pattern (RE2 syntax, same classes as the Spark pattern).
WORD_RE = r"'[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*'"
# Suffix rules of the noun test for words the lexicon lacks.
RULE_NOT_NOUN = (
    "(regexp_full_match({w}, '[0-9]+') OR suffix({w}, 'ly') OR suffix({w}, 'ing') OR suffix({w}, 'ed') "
    "OR suffix({w}, 'ous') OR suffix({w}, 'ful') OR suffix({w}, 'ive') OR suffix({w}, 'ble'))"
)
RULE_TAG = (
    "CASE WHEN regexp_full_match({w}, '[0-9]+') THEN 'NUM' "
    "WHEN suffix({w}, 'ly') THEN 'ADV' "
    "WHEN suffix({w}, 'ing') OR suffix({w}, 'ed') THEN 'VERB' "
    "WHEN suffix({w}, 'ous') OR suffix({w}, 'ful') OR suffix({w}, 'ive') OR suffix({w}, 'ble') THEN 'ADJ' "
    "ELSE 'NOUN' END"
)


def words_of(text: str) -> str:
    return f"regexp_extract_all(replace(lower({text}), '’', ''''), {WORD_RE})"


def noun_test(w: str, lw: str = "l.word", ln: str = "l.noun") -> str:
    return f"(CASE WHEN {lw} IS NOT NULL THEN {ln} ELSE NOT {RULE_NOT_NOUN.format(w=w)} END)"


# Records once per position, their decode status and body.
DECODED = """
rec AS (SELECT DISTINCT topic, topic_partition, topic_offset, publish_ts, value FROM topic_messages),
txt AS (SELECT *, try(decode(value)) AS t FROM rec),
dec AS (
    SELECT topic, topic_partition, topic_offset, publish_ts, value, t,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN t IS NULL THEN 'bad_utf8'
                WHEN NOT coalesce(json_valid(t), false) THEN 'bad_json'
                WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
                WHEN coalesce(json_type(t, '$.comment') = 'VARCHAR', false) THEN 'ok'
                ELSE 'no_comment' END AS status
    FROM txt),
decoded AS (
    SELECT *, CASE WHEN status = 'ok' THEN json_extract_string(t, '$.comment') END AS body FROM dec)
"""

# Parsed-profile words of valid records (stop words dropped), with record columns.
RECORD_WORDS = DECODED + f""",
rw0 AS (SELECT topic, topic_partition, topic_offset, publish_ts, unnest({words_of('body')}) AS word
        FROM decoded WHERE status = 'ok'),
rw AS (SELECT * FROM rw0 WHERE word NOT IN (SELECT word FROM stop_words))
"""

# Wire-profile pieces of records.
WIRE_PIECES = """
wrec AS (SELECT DISTINCT topic, topic_partition, topic_offset, value FROM topic_messages WHERE value IS NOT NULL),
wsplit AS (SELECT topic, topic_partition, topic_offset, string_split(decode(value, 'ignore'), ' ') AS arr FROM wrec),
wp0 AS (SELECT topic, topic_partition, topic_offset, unnest(range(len(arr))) AS piece, lower(unnest(arr)) AS raw
        FROM wsplit),
wp1 AS (SELECT * FROM wp0 WHERE raw NOT IN (SELECT word FROM stop_words)),
wp AS (SELECT topic, topic_partition, topic_offset, piece::INTEGER AS piece,
              regexp_replace(raw, '[^a-zA-Z0-9 \\t\\n\\x0B\\f\\r]', '', 'g') AS word FROM wp1)
"""

LEXICON = """
lex AS (SELECT word, coalesce(bool_or(pos_tags = ['NOUN'] OR pos_tags = ['PROPN']), false) AS noun
        FROM pos_lexicon WHERE word IS NOT NULL GROUP BY word)
"""

# Current comment versions and their tokens (stop words dropped, positions kept).
COMMENT_TOKENS = f"""
cur AS (SELECT * FROM forum_comments
        QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_ts DESC) = 1),
ct0 AS (SELECT comment_id, channel, author, ts, {words_of('body')} AS arr FROM cur WHERE body IS NOT NULL),
ct1 AS (SELECT comment_id, channel, author, ts, unnest(range(len(arr)))::INTEGER AS pos, unnest(arr) AS word FROM ct0),
ct AS (SELECT * FROM ct1 WHERE word NOT IN (SELECT word FROM stop_words))
"""

NOUN_TOKENS = COMMENT_TOKENS + "," + LEXICON + f""",
nt AS (SELECT ct.* FROM ct LEFT JOIN lex l ON l.word = ct.word WHERE {noun_test('ct.word')})
"""

# Valid count messages.
VALID_COUNTS = """
cm AS (SELECT run_id, batch_id, key, value, publish_ts,
              CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
       FROM count_messages),
cmp AS (SELECT *,
               CASE WHEN value IS NULL THEN 'null_value'
                    WHEN j IS NULL THEN 'bad_json'
                    WHEN NOT (coalesce(json_type(j, '$.word') = 'VARCHAR', false)
                              AND coalesce(json_type(j, '$.count') IN ('BIGINT', 'UBIGINT'), false)
                              AND coalesce(TRY_CAST(json_extract(j, '$.count') AS BIGINT) >= 0, false))
                      THEN 'bad_fields'
                    WHEN key IS DISTINCT FROM json_extract_string(j, '$.word') THEN 'key_mismatch'
               END AS reason
        FROM cm),
vc AS (SELECT run_id, batch_id, json_extract_string(j, '$.word') AS word,
              CAST(json_extract(j, '$.count') AS BIGINT) AS count, publish_ts
       FROM cmp WHERE reason IS NULL OR reason = 'key_mismatch')
"""


def _w(body: str) -> str:
    return "WITH " + body


WORD_COUNTS = _w(RECORD_WORDS) + "SELECT word, count(*)::BIGINT AS count FROM rw GROUP BY word"

NOUN_COUNTS = _w(RECORD_WORDS + "," + LEXICON + f""",
c AS (SELECT word, count(*)::BIGINT AS count FROM rw GROUP BY word)
""") + f"SELECT c.word, c.count FROM c LEFT JOIN lex l ON l.word = c.word WHERE {noun_test('c.word')}"

NOUN_COUNTS_WIRE = _w(WIRE_PIECES + "," + LEXICON + f""",
c AS (SELECT word, count(*)::BIGINT AS count FROM wp WHERE word <> 'comment' AND word <> '' GROUP BY word)
""") + f"SELECT c.word, c.count FROM c LEFT JOIN lex l ON l.word = c.word WHERE {noun_test('c.word')}"

TOPIC_NOUN_COUNTS = _w(RECORD_WORDS + "," + LEXICON + """,
c AS (SELECT topic, word, count(*)::BIGINT AS count FROM rw GROUP BY topic, word)
""") + f"SELECT c.topic, c.word, c.count FROM c LEFT JOIN lex l ON l.word = c.word WHERE {noun_test('c.word')}"

NOUN_LEADERBOARD = f"""SELECT word, count, row_number() OVER (ORDER BY count DESC, word)::BIGINT AS position
FROM ({NOUN_COUNTS})"""

STREAM_TOP_NOUNS = f"""SELECT position::INTEGER AS position, word, count FROM ({NOUN_LEADERBOARD}) WHERE position <= 20"""

DECODE_MESSAGES = _w(DECODED) + "SELECT topic, topic_partition, topic_offset, publish_ts, status, body FROM decoded"

MALFORMED_SUMMARY = _w(DECODED) + "SELECT topic, status, count(*)::BIGINT AS records FROM decoded GROUP BY topic, status"

DUPLICATE_MESSAGES = """
WITH r AS (SELECT DISTINCT topic, topic_partition, topic_offset, publish_ts, value FROM topic_messages WHERE value IS NOT NULL)
SELECT topic, value, count(*)::BIGINT AS copies, count(DISTINCT topic_partition)::BIGINT AS partitions,
       min(publish_ts) AS first_offset_ts, max(publish_ts) AS last_offset_ts
FROM r GROUP BY topic, value HAVING count(*) >= 2
"""

TOPIC_OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT topic, topic_partition, topic_offset FROM topic_messages),
l AS (SELECT *, lag(topic_offset) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) AS prev FROM o)
SELECT topic, topic_partition, prev + 1 AS gap_start, topic_offset - 1 AS gap_end,
       topic_offset - prev - 1 AS missing
FROM l WHERE topic_offset - prev > 1
"""

MESSAGE_RATE = _w(DECODED) + """
SELECT topic, time_bucket(INTERVAL 1 MINUTE, publish_ts) AS minute, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS valid,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes
FROM decoded GROUP BY ALL
"""

LATE_MESSAGES = """
WITH r AS (SELECT DISTINCT topic, topic_partition, topic_offset, publish_ts FROM topic_messages),
m AS (SELECT *, max(publish_ts) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r)
SELECT topic, topic_partition, topic_offset, publish_ts,
       (epoch_us(prev) - epoch_us(publish_ts))::BIGINT AS lateness_us
FROM m WHERE publish_ts < prev
"""

TOKENIZE_WIRE = _w(WIRE_PIECES) + """
SELECT topic, topic_partition, topic_offset, piece, word FROM wp WHERE word <> 'comment' AND word <> ''
"""

STOP_WORD_LEAKS = _w(WIRE_PIECES) + """
SELECT word, count(*)::BIGINT AS leaked FROM wp
WHERE word <> 'comment' AND word <> '' AND word IN (SELECT word FROM stop_words) GROUP BY word
"""

TAG_VOCABULARY = _w(RECORD_WORDS + """,
w AS (SELECT DISTINCT word FROM rw),
lc AS (SELECT word, arg_min(pos_tags, array_to_string(list_transform(pos_tags, lambda x: coalesce(x, '')), ','))
              FILTER (WHERE pos_tags IS NOT NULL) AS pos_tags
       FROM pos_lexicon WHERE word IS NOT NULL GROUP BY word)
""") + f"""SELECT w.word, CASE WHEN lc.word IS NOT NULL THEN lc.pos_tags ELSE [{RULE_TAG.format(w='w.word')}] END AS pos_tags,
       lc.word IS NOT NULL AS in_lexicon
FROM w LEFT JOIN lc ON lc.word = w.word"""

COUNT_TAGS = f"""WITH tv AS ({TAG_VOCABULARY}), wc AS ({WORD_COUNTS})
SELECT tv.pos_tags, count(*)::BIGINT AS words, coalesce(sum(wc.count), 0)::BIGINT AS mentions
FROM tv LEFT JOIN wc ON wc.word = tv.word GROUP BY tv.pos_tags"""

ENCODE_COUNTS = f"""SELECT word AS key, '{{"word":' || to_json(word) || ',"count":' || count || '}}' AS value
FROM ({NOUN_COUNTS})"""

PROFILE_DIFF = f"""WITH w AS ({NOUN_COUNTS_WIRE}), p AS ({NOUN_COUNTS}),
b AS (SELECT coalesce(w.word, p.word) AS word, coalesce(w.count, 0)::BIGINT AS wire, coalesce(p.count, 0)::BIGINT AS parsed
      FROM w FULL OUTER JOIN p ON w.word = p.word)
SELECT word, wire, parsed, wire - parsed AS diff FROM b WHERE wire <> parsed"""

TOKENIZE_COMMENTS = _w(COMMENT_TOKENS) + "SELECT comment_id, pos, word FROM ct"

LATEST_COMMENT_VERSIONS = """
WITH v AS (SELECT comment_id, count(DISTINCT fetched_ts)::BIGINT AS versions, min(fetched_ts) AS first_fetched_ts
           FROM forum_comments GROUP BY comment_id),
cur AS (SELECT * FROM forum_comments QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_ts DESC) = 1)
SELECT cur.comment_id, channel, author, parent_id, ts, fetched_ts, edited_ts, score, body, versions, first_fetched_ts
FROM cur JOIN v USING (comment_id)
"""

STREAM_COMMENT_UPSERT = """
SELECT comment_id, channel, author, parent_id, ts, fetched_ts, edited_ts, score, body FROM forum_comments
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_ts DESC) = 1
"""

COMMENT_NOUN_COUNTS = _w(NOUN_TOKENS) + "SELECT word, count(*)::BIGINT AS count FROM nt GROUP BY word"

TOP_NOUNS = f"""SELECT * FROM (SELECT row_number() OVER (ORDER BY count DESC, word)::BIGINT AS position, word, count
FROM ({COMMENT_NOUN_COUNTS})) WHERE position <= 20"""

CHANNEL_NOUN_COUNTS = _w(NOUN_TOKENS) + "SELECT channel, word, count(*)::BIGINT AS count FROM nt GROUP BY channel, word"

CHANNEL_TOP_NOUNS = f"""SELECT * FROM (SELECT channel,
    row_number() OVER (PARTITION BY channel ORDER BY count DESC, word)::INTEGER AS position, word, count
FROM ({CHANNEL_NOUN_COUNTS})) WHERE position <= 10"""

DAILY_NOUN_COUNTS = _w(NOUN_TOKENS) + """
SELECT CAST(time_bucket(INTERVAL 1 DAY, ts) AS DATE) AS day, word, count(*)::BIGINT AS count FROM nt GROUP BY ALL
"""

LANGUAGE_NOUN_COUNTS = _w(NOUN_TOKENS + """,
cl AS (SELECT DISTINCT name, lang FROM channels)
""") + "SELECT cl.lang, nt.word, count(*)::BIGINT AS count FROM nt LEFT JOIN cl ON cl.name = nt.channel GROUP BY ALL"

CHANNEL_OVERLAP = _w(NOUN_TOKENS + """,
ch AS (SELECT DISTINCT channel FROM cur WHERE channel IS NOT NULL),
items AS (SELECT DISTINCT channel, 'a' AS kind, author AS item FROM cur WHERE author IS NOT NULL
          UNION ALL SELECT DISTINCT channel, 'n', word FROM nt),
per AS (SELECT a.channel AS channel_a, b.channel AS channel_b, i.kind, i.item, count(DISTINCT i.channel) AS n
        FROM ch a JOIN ch b ON a.channel < b.channel LEFT JOIN items i ON i.channel IN (a.channel, b.channel) GROUP BY ALL)
""") + """
SELECT channel_a, channel_b,
       count(*) FILTER (WHERE kind = 'a' AND n = 2)::BIGINT AS shared_authors,
       count(*) FILTER (WHERE kind = 'a' AND n = 2) / nullif(count(*) FILTER (WHERE kind = 'a'), 0) AS author_overlap,
       count(*) FILTER (WHERE kind = 'n' AND n = 2)::BIGINT AS shared_nouns,
       count(*) FILTER (WHERE kind = 'n' AND n = 2) / nullif(count(*) FILTER (WHERE kind = 'n'), 0) AS noun_overlap
FROM per GROUP BY ALL
"""

COMMENT_SENTIMENT_TERMS = _w(NOUN_TOKENS + """,
s AS (SELECT word, count(*) FILTER (WHERE score > 1) AS hi, count(*) FILTER (WHERE score < 1) AS lo
      FROM nt JOIN (SELECT comment_id, score FROM cur) USING (comment_id) GROUP BY word)
""") + """
SELECT word, hi::BIGINT AS high_count, lo::BIGINT AS low_count,
       coalesce(hi / nullif(sum(hi) OVER (), 0), 0)::DOUBLE AS high_share, coalesce(lo / nullif(sum(lo) OVER (), 0), 0)::DOUBLE AS low_share,
       CASE WHEN hi > 0 THEN row_number() OVER (ORDER BY hi DESC, word) END AS high_position,
       CASE WHEN lo > 0 THEN row_number() OVER (ORDER BY lo DESC, word) END AS low_position
FROM s WHERE hi + lo > 0
"""

HOURLY_TERM_COUNTS = _w(COMMENT_TOKENS) + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, word, count(*)::BIGINT AS count FROM ct GROUP BY ALL
"""

SLIDING_TERM_TREND = _w(NOUN_TOKENS + """,
s AS (SELECT word, time_bucket(INTERVAL 15 MINUTE, ts) AS b FROM nt)
""") + """
SELECT b - INTERVAL (k * 15) MINUTE AS window_start, word, count(*)::BIGINT AS count
FROM s, range(4) t(k) GROUP BY ALL
"""

TRENDING_NOUNS = f"""WITH d AS ({DAILY_NOUN_COUNTS}),
dd AS (SELECT max(CAST(time_bucket(INTERVAL 1 DAY, ts) AS DATE)) AS day FROM forum_comments),
t AS (SELECT word, count AS today FROM d WHERE day = (SELECT day FROM dd)),
y AS (SELECT word, count AS before FROM d WHERE day = (SELECT day FROM dd) - 1),
c AS (SELECT t.word, today, coalesce(before, 0)::BIGINT AS before,
             (today + 1)::DOUBLE / (coalesce(before, 0) + 1) AS growth
      FROM t LEFT JOIN y USING (word) WHERE today >= 5)
SELECT * FROM (SELECT row_number() OVER (ORDER BY growth DESC, today DESC, word)::INTEGER AS position,
       word, today, before, growth FROM c) WHERE position <= 20"""

TERM_BURSTS = _w(NOUN_TOKENS + """,
h AS (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour, word, count(*)::BIGINT AS count FROM nt GROUP BY ALL),
b AS (SELECT h1.hour, h1.word, h1.count,
             coalesce((SELECT sum(h2.count) FROM h h2 WHERE h2.word = h1.word
                       AND h2.hour >= h1.hour - INTERVAL 24 HOUR AND h2.hour < h1.hour), 0) / 24.0 AS baseline
      FROM h h1)
""") + "SELECT hour, word, count, baseline::DOUBLE AS baseline FROM b WHERE count >= 10 AND count >= 4 * baseline"

THREAD_NOUN_COUNTS = "WITH RECURSIVE " + (NOUN_TOKENS + """,
ids AS (SELECT comment_id, parent_id FROM cur),
link AS (SELECT i.comment_id, CASE WHEN p.comment_id IS NOT NULL THEN i.parent_id END AS up
         FROM ids i LEFT JOIN ids p ON p.comment_id = i.parent_id),
walk AS (
    SELECT comment_id, comment_id AS node, 0 AS depth FROM link
    UNION ALL
    SELECT w.comment_id, l.up, w.depth + 1 FROM walk w JOIN link l ON l.comment_id = w.node
    WHERE l.up IS NOT NULL AND w.depth < 100000),
roots AS (SELECT comment_id, arg_max(node, depth) AS root_id FROM walk GROUP BY comment_id)
""") + "SELECT r.root_id, nt.word, count(*)::BIGINT AS count FROM nt JOIN roots r USING (comment_id) GROUP BY ALL"

DOCUMENT_FREQUENCY = _w(COMMENT_TOKENS) + """
SELECT word, count(DISTINCT comment_id)::BIGINT AS comments, count(*)::BIGINT AS occurrences FROM ct GROUP BY word
"""

CHANNEL_DISTINCTIVE_TERMS = _w(COMMENT_TOKENS + """,
o AS (SELECT channel, word, count(*) AS occ FROM ct GROUP BY ALL),
s AS (SELECT channel, sum(occ) AS size FROM o GROUP BY channel),
g AS (SELECT word, count(*) AS groups FROM o GROUP BY word),
n AS (SELECT count(*) AS n FROM s),
sc AS (SELECT o.channel, o.word, (occ / size) * ln((SELECT n FROM n) / groups) AS score
       FROM o JOIN s USING (channel) JOIN g USING (word))
""") + """
SELECT * FROM (SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY score DESC, word)::INTEGER AS position,
       word, score::DOUBLE AS score FROM sc WHERE score > 0) WHERE position <= 10
"""

BIGRAM_COUNTS = _w(COMMENT_TOKENS + """,
b AS (SELECT word AS first, lead(word) OVER (PARTITION BY comment_id ORDER BY pos) AS second FROM ct)
""") + "SELECT first, second, count(*)::BIGINT AS count FROM b WHERE second IS NOT NULL GROUP BY ALL"

UNKNOWN_WORDS = _w(COMMENT_TOKENS + """,
u AS (SELECT word, count(*)::BIGINT AS count, count(DISTINCT comment_id)::BIGINT AS comments FROM ct
      WHERE word NOT IN (SELECT word FROM pos_lexicon WHERE word IS NOT NULL) GROUP BY word)
""") + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS position, word, count, comments FROM u)
WHERE position <= 100
"""

LEXICON_COVERAGE = _w(COMMENT_TOKENS + """,
k AS (SELECT DISTINCT word FROM pos_lexicon WHERE word IS NOT NULL)
""") + """
SELECT channel, count(*)::BIGINT AS tokens, count(k.word)::BIGINT AS covered, (count(k.word) / count(*))::DOUBLE AS share
FROM ct LEFT JOIN k ON k.word = ct.word GROUP BY channel
"""

TAGGED_TOKENS = COMMENT_TOKENS + f""",
lc AS (SELECT word, arg_min(pos_tags, array_to_string(list_transform(pos_tags, lambda x: coalesce(x, '')), ','))
              FILTER (WHERE pos_tags IS NOT NULL) AS pos_tags
       FROM pos_lexicon WHERE word IS NOT NULL GROUP BY word),
tt AS (SELECT ct.*, CASE WHEN lc.word IS NOT NULL THEN coalesce(lc.pos_tags[1], 'X')
                         ELSE {RULE_TAG.format(w='ct.word')} END AS pos_tag
       FROM ct LEFT JOIN lc ON lc.word = ct.word)
"""

TAG_DISTRIBUTION = _w(TAGGED_TOKENS) + """
SELECT pos_tag, count(*)::BIGINT AS occurrences, count(DISTINCT word)::BIGINT AS words FROM tt GROUP BY pos_tag
"""

TAG_TEXT = _w(TAGGED_TOKENS + """,
l AS (SELECT comment_id, list({'word': word, 'pos_tag': pos_tag} ORDER BY pos) AS tagged FROM tt GROUP BY comment_id)
""") + """
SELECT cur.comment_id, coalesce(l.tagged, []::STRUCT(word VARCHAR, pos_tag VARCHAR)[]) AS tagged
FROM cur LEFT JOIN l USING (comment_id) WHERE cur.body IS NOT NULL
"""

FIRST_TAG = f"""SELECT comment_id, tagged[1].word AS first_word, tagged[1].pos_tag AS first_tag FROM ({TAG_TEXT})"""

SEARCH_COMMENTS = _w(COMMENT_TOKENS + """,
h AS (SELECT comment_id, count(*)::BIGINT AS hits FROM ct WHERE word IN ('roar', 'bricklee') GROUP BY comment_id
      HAVING count(DISTINCT word) = 2)
""") + "SELECT cur.comment_id, cur.channel, cur.ts, h.hits, cur.body FROM h JOIN cur USING (comment_id)"

TERM_COMMENT_INDEX = _w(COMMENT_TOKENS) + """
SELECT word, comment_id, count(*)::INTEGER AS hits, min(pos)::INTEGER AS first_pos, any_value(channel) AS channel,
       any_value(ts) AS ts
FROM ct GROUP BY word, comment_id
"""

COMMENT_FETCH_LAG = """
WITH f AS (SELECT comment_id, arg_min(channel, fetched_ts) AS channel,
                  (epoch_us(min(fetched_ts)) - epoch_us(arg_min(ts, fetched_ts))) / 1e6 AS lag
           FROM forum_comments GROUP BY comment_id),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY lag) AS rk, count(*) OVER (PARTITION BY channel) AS n FROM f)
SELECT channel, count(*)::BIGINT AS comments, count(*) FILTER (WHERE lag > 3600)::BIGINT AS late,
       max(lag)::DOUBLE AS max_lag, max(lag) FILTER (WHERE rk = ceil(n / 2.0))::DOUBLE AS median_lag
FROM r GROUP BY channel
"""

AUTHOR_ACTIVITY = _w(COMMENT_TOKENS + """,
a AS (SELECT * FROM cur WHERE author IS NOT NULL),
t AS (SELECT comment_id, count(*) AS n FROM ct GROUP BY comment_id),
total AS (SELECT count(*) AS n FROM a)
""") + """
SELECT author, count(DISTINCT a.comment_id)::BIGINT AS comments, count(DISTINCT channel)::BIGINT AS channels,
       coalesce(sum(t.n), 0)::BIGINT AS tokens, (count(DISTINCT a.comment_id) / (SELECT n FROM total))::DOUBLE AS share,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM a LEFT JOIN t USING (comment_id) GROUP BY author
"""

REPEATED_BODIES = """
WITH cur AS (SELECT * FROM forum_comments QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_ts DESC) = 1),
n AS (SELECT *, lower(trim(regexp_replace(body, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))) AS norm FROM cur WHERE body IS NOT NULL)
SELECT norm, count(DISTINCT comment_id)::BIGINT AS comments, count(DISTINCT author)::BIGINT AS authors,
       count(DISTINCT channel)::BIGINT AS channels, min(ts) AS first_ts
FROM n WHERE norm <> '' AND norm NOT IN ('[deleted]', '[removed]')
GROUP BY norm HAVING count(DISTINCT comment_id) >= 3
"""

CHANNEL_ACTIVITY = """
WITH cur AS (SELECT *, CAST(time_bucket(INTERVAL 1 DAY, ts) AS DATE) AS day FROM forum_comments
             QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_ts DESC) = 1),
days AS (SELECT unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM cur),
per AS (SELECT channel, day, count(DISTINCT comment_id) AS comments, count(DISTINCT author) AS authors FROM cur GROUP BY ALL)
SELECT c.channel_id, c.name, d.day, coalesce(p.comments, 0)::BIGINT AS comments, coalesce(p.authors, 0)::BIGINT AS authors
FROM channels c, days d LEFT JOIN per p ON p.channel = c.name AND p.day = d.day
"""

TERM_COOCCURRENCE = _w(NOUN_TOKENS + """,
d AS (SELECT DISTINCT comment_id, word FROM nt)
""") + """
SELECT a.word AS word_a, b.word AS word_b, count(*)::BIGINT AS comments
FROM d a JOIN d b ON a.comment_id = b.comment_id AND a.word < b.word GROUP BY ALL HAVING count(*) >= 2
"""

TERM_CLUSTERS = "WITH RECURSIVE " + NOUN_TOKENS + """,
d AS (SELECT DISTINCT comment_id, word FROM nt),
p AS (SELECT a.word AS a, b.word AS b FROM d a JOIN d b ON a.comment_id = b.comment_id AND a.word < b.word
      GROUP BY ALL HAVING count(*) >= 5),
e AS (SELECT a AS u, b AS v FROM p UNION SELECT b, a FROM p),
reach(node, label) AS (SELECT DISTINCT u, u FROM e UNION SELECT e.v, r.label FROM reach r JOIN e ON e.u = r.node)
SELECT node AS word, min(label) AS cluster, count(DISTINCT label)::BIGINT AS cluster_size FROM reach GROUP BY node
"""

HUMAN_NOUN_COUNTS = _w(NOUN_TOKENS + """,
nb AS (SELECT comment_id, lower(trim(regexp_replace(body, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))) AS norm
       FROM cur WHERE body IS NOT NULL),
rep AS (SELECT norm FROM nb WHERE norm <> '' AND norm NOT IN ('[deleted]', '[removed]')
        GROUP BY norm HAVING count(DISTINCT comment_id) >= 3)
""") + """
SELECT word, count(*)::BIGINT AS count FROM nt
WHERE comment_id NOT IN (SELECT comment_id FROM nb WHERE norm IN (SELECT norm FROM rep)) GROUP BY word
"""

LATEST_COUNTS = _w(VALID_COUNTS) + "SELECT run_id, word, max(count)::BIGINT AS count FROM vc GROUP BY run_id, word"

COUNT_GROWTH = _w(VALID_COUNTS + """,
t AS (SELECT run_id, word, batch_id, max(count) AS total FROM vc GROUP BY ALL)
""") + """
SELECT run_id, word, batch_id, total::BIGINT AS total,
       (total - coalesce(lag(total) OVER (PARTITION BY run_id, word ORDER BY batch_id), 0))::BIGINT AS new_mentions
FROM t
"""

HOURLY_COUNT_GROWTH = f"""WITH g AS ({COUNT_GROWTH}),
bt AS (SELECT run_id, batch_id, min(publish_ts) AS ts FROM count_messages GROUP BY ALL)
SELECT g.run_id, g.word, time_bucket(INTERVAL 1 HOUR, bt.ts) AS hour, sum(new_mentions)::BIGINT AS new_mentions
FROM g JOIN bt USING (run_id, batch_id) GROUP BY ALL"""

SEARCH_TERMS = f"""SELECT * FROM ({LATEST_COUNTS}) WHERE starts_with(word, 'gr')"""

TOP_TERMS_PER_RUN = f"""SELECT * FROM (SELECT run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY count DESC, word)::INTEGER AS position, word, count
FROM ({LATEST_COUNTS})) WHERE position <= 10"""

REDELIVERED_BATCHES = """
WITH k AS (SELECT run_id, batch_id, key, count(*) AS n FROM count_messages GROUP BY ALL),
g AS (SELECT run_id, batch_id, min(publish_ts) AS first_ts, max(publish_ts) AS last_ts, count(*) AS rows
      FROM count_messages GROUP BY ALL)
SELECT g.run_id, g.batch_id, g.rows::BIGINT AS rows, count(*)::BIGINT AS distinct_keys, max(n)::BIGINT AS deliveries,
       g.first_ts, g.last_ts
FROM g JOIN k USING (run_id, batch_id)
GROUP BY g.run_id, g.batch_id, g.rows, g.first_ts, g.last_ts HAVING max(n) >= 2
"""

COUNT_LOG_ANOMALIES = _w(VALID_COUNTS + """,
b AS (SELECT run_id, word, batch_id, min(count) AS mn, max(count) AS mx FROM vc GROUP BY ALL),
p AS (SELECT *, max(mx) OVER (PARTITION BY run_id, word ORDER BY batch_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM b)
""") + """
SELECT run_id, word, batch_id, CASE WHEN mn <> mx THEN 'conflict' ELSE 'decrease' END AS kind,
       (CASE WHEN mn <> mx THEN mn ELSE mx END)::BIGINT AS count,
       (CASE WHEN mn <> mx THEN NULL ELSE prev END)::BIGINT AS prev_count
FROM p WHERE mn <> mx OR coalesce(mx < prev, false)
"""

RUN_SUMMARY = _w(VALID_COUNTS + """,
l AS (SELECT run_id, word, max(count) AS count FROM vc GROUP BY ALL),
w AS (SELECT run_id, count(*) AS words, sum(count) AS mentions FROM l GROUP BY run_id),
a AS (SELECT run_id, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(DISTINCT batch_id) AS batches,
             count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'key_mismatch') AS invalid_rows,
             min(publish_ts) AS first_ts, max(publish_ts) AS last_ts
      FROM cmp GROUP BY run_id)
""") + """
SELECT a.run_id, first_batch, last_batch, batches::BIGINT AS batches, coalesce(words, 0)::BIGINT AS words,
       coalesce(mentions, 0)::BIGINT AS mentions, invalid_rows::BIGINT AS invalid_rows, first_ts, last_ts
FROM a LEFT JOIN w USING (run_id)
"""

WORD_FIRST_SEEN = _w(VALID_COUNTS + """,
b AS (SELECT run_id, word, batch_id, max(count) AS c, min(publish_ts) AS t FROM vc GROUP BY ALL)
""") + """
SELECT run_id, word, batch_id AS first_batch, c::BIGINT AS first_count, t AS first_ts FROM b
QUALIFY row_number() OVER (PARTITION BY run_id, word ORDER BY batch_id) = 1
"""

COUNT_LOG_QUARANTINE = _w(VALID_COUNTS) + """
SELECT run_id, batch_id, key, value, publish_ts, reason FROM cmp WHERE reason IS NOT NULL
"""

COUNT_LOG_INDEX = _w(VALID_COUNTS + """,
b AS (SELECT run_id, word, batch_id, max(count) AS c, max(publish_ts) AS t FROM vc GROUP BY ALL)
""") + """
SELECT run_id, word, max(c)::BIGINT AS count, max(batch_id) AS last_batch_id, arg_max(t, batch_id) AS updated_ts
FROM b GROUP BY run_id, word
"""

LEXICON_CONFLICTS = """
WITH l AS (SELECT *, lower(regexp_replace(word, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS norm
           FROM pos_lexicon WHERE word IS NOT NULL)
SELECT norm, count(*)::BIGINT AS rows, count(DISTINCT word)::BIGINT AS spellings,
       (count(DISTINCT to_json(pos_tags)) + max(CASE WHEN pos_tags IS NULL THEN 1 ELSE 0 END))::BIGINT AS tag_lists
FROM l GROUP BY norm HAVING count(*) > 1
"""

LEXICON_CLEAN = """
WITH l AS (SELECT lower(regexp_replace(word, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS norm,
                  list_filter(pos_tags, lambda x: x IS NOT NULL) AS tags
           FROM pos_lexicon WHERE word IS NOT NULL),
c AS (SELECT norm, tags, count(*) AS n FROM l WHERE norm <> '' AND tags IS NOT NULL AND len(tags) > 0 GROUP BY ALL)
SELECT norm AS word, arg_min(tags, (-n, array_to_string(tags, ','))) AS pos_tags, sum(n)::BIGINT AS rows
FROM c GROUP BY norm
"""

# Query name -> statement.
ORACLES = {
    "word_counts": WORD_COUNTS,
    "noun_counts": NOUN_COUNTS,
    "noun_counts_batch": NOUN_COUNTS,
    "noun_counts_wire_batch": NOUN_COUNTS_WIRE,
    "noun_counts_wire": NOUN_COUNTS_WIRE,
    "stream_topic_noun_counts": TOPIC_NOUN_COUNTS,
    "noun_leaderboard": NOUN_LEADERBOARD,
    "stream_top_nouns": STREAM_TOP_NOUNS,
    "decode_messages": DECODE_MESSAGES,
    "stream_decode_quarantine": DECODE_MESSAGES,
    "malformed_summary": MALFORMED_SUMMARY,
    "duplicate_messages": DUPLICATE_MESSAGES,
    "topic_offset_gaps": TOPIC_OFFSET_GAPS,
    "message_rate": MESSAGE_RATE,
    "late_messages": LATE_MESSAGES,
    "tokenize_wire": TOKENIZE_WIRE,
    "stop_word_leaks": STOP_WORD_LEAKS,
    "tag_vocabulary": TAG_VOCABULARY,
    "count_tags": COUNT_TAGS,
    "encode_counts": ENCODE_COUNTS,
    "profile_diff": PROFILE_DIFF,
    "tokenize_comments": TOKENIZE_COMMENTS,
    "latest_comment_versions": LATEST_COMMENT_VERSIONS,
    "stream_comment_upsert": STREAM_COMMENT_UPSERT,
    "comment_noun_counts": COMMENT_NOUN_COUNTS,
    "top_nouns": TOP_NOUNS,
    "channel_noun_counts": CHANNEL_NOUN_COUNTS,
    "channel_top_nouns": CHANNEL_TOP_NOUNS,
    "channel_overlap": CHANNEL_OVERLAP,
    "comment_sentiment_terms": COMMENT_SENTIMENT_TERMS,
    "daily_noun_counts": DAILY_NOUN_COUNTS,
    "language_noun_counts": LANGUAGE_NOUN_COUNTS,
    "hourly_term_counts": HOURLY_TERM_COUNTS,
    "sliding_term_trend": SLIDING_TERM_TREND,
    "trending_nouns": TRENDING_NOUNS,
    "term_bursts": TERM_BURSTS,
    "thread_noun_counts": THREAD_NOUN_COUNTS,
    "document_frequency": DOCUMENT_FREQUENCY,
    "channel_distinctive_terms": CHANNEL_DISTINCTIVE_TERMS,
    "bigram_counts": BIGRAM_COUNTS,
    "unknown_words": UNKNOWN_WORDS,
    "lexicon_coverage": LEXICON_COVERAGE,
    "tag_distribution": TAG_DISTRIBUTION,
    "tag_text": TAG_TEXT,
    "first_tag": FIRST_TAG,
    "search_comments": SEARCH_COMMENTS,
    "term_comment_index": TERM_COMMENT_INDEX,
    "comment_fetch_lag": COMMENT_FETCH_LAG,
    "author_activity": AUTHOR_ACTIVITY,
    "repeated_bodies": REPEATED_BODIES,
    "channel_activity": CHANNEL_ACTIVITY,
    "term_cooccurrence": TERM_COOCCURRENCE,
    "term_clusters": TERM_CLUSTERS,
    "human_noun_counts": HUMAN_NOUN_COUNTS,
    "stream_latest_counts": LATEST_COUNTS,
    "count_log_index": COUNT_LOG_INDEX,
    "lexicon_conflicts": LEXICON_CONFLICTS,
    "lexicon_clean": LEXICON_CLEAN,
}
