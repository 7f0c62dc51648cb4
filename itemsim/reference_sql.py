"""DuckDB SQL stating what the deterministic jobs of :mod:`itemsim.jobs` return.

Each constant is a complete query over the input tables registered as views
under their own names (``action_log``, ``event_log``, ``app_catalog``, ...),
with the jobs' default parameters written in.  The tests run both sides on
the same tables and compare the rows.  Jobs whose output is not fixed
(trained embeddings, approximate counts and neighbours, iterative TextRank
scores and anything built on them) have no entry.
"""

from __future__ import annotations

AS_OF = 20240614

# ---------------------------------------------------------------- shared fragments
# A JVM double literal and a plain decimal numeral, as in itemsim.functions.numbers.
_JVM_DOUBLE = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*$'"
_DECIMAL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _jvm_double(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, {_JVM_DOUBLE}) "
            f"THEN TRY_CAST(regexp_replace(trim({x}), '[dDfF]$', '') AS DOUBLE) END)")


def _valid_device(x: str) -> str:
    stripped = f"regexp_replace({x}, '0', '', 'g')"
    return f"coalesce(length({x}) = 15 AND {_jvm_double(stripped)} > 0, false)"


def _reads_one(x: str) -> str:
    return (f"coalesce(regexp_matches(trim({x}), {_DECIMAL}) "
            f"AND TRY_CAST(trim({x}) AS DOUBLE) = 1, false)")


def _integral_key(x: str) -> str:
    d = _jvm_double(x)
    return f"(CASE WHEN {d} = floor({d}) AND abs({d}) < 9.2e18 THEN CAST(floor({d}) AS BIGINT) END)"


_CATEGORY_SEGMENT = ("CASE WHEN app_category_id BETWEEN 1 AND 33 THEN 'app' "
                     "WHEN app_category_id BETWEEN 34 AND 50 THEN 'game' END")
_LEGACY_SEGMENT = ("CASE WHEN app_category_id BETWEEN 14 AND 31 THEN 'game' "
                   "WHEN app_category_id IS NOT NULL THEN 'store' END")


def _action_events(code: int = 1, bounded: bool = True, keep_day: bool = False,
                   key: str = "pak_id", segment: str = _CATEGORY_SEGMENT) -> str:
    bound = f"AND l.stat_date <= {AS_OF}" if bounded else ""
    day = ", l.stat_date" if keep_day else ""
    name_ok = "AND s.app_name IS NOT NULL" if key == "app_name" else ""
    return f"""
    SELECT l.imei AS "user", s.{key} AS item, l.oper_time AS ts, s.segment{day}
    FROM action_log l
    JOIN (SELECT pak_id, app_name, {segment} AS segment FROM app_catalog
          WHERE stat_date = {AS_OF}) s ON l.pak_id = s.pak_id
    WHERE l.oper_event = {code} {bound} AND l.imei IS NOT NULL AND l.imei <> ''
      AND l.oper_time IS NOT NULL AND s.segment IS NOT NULL {name_ok}"""


_STATUS = "misc_map['status']"
_TYPE = "misc_map['type']"


def _client_events(kind: str = "install", lo: int | None = 20240607, keep_day: bool = False) -> str:
    if kind == "install":
        what = (f"event_name = 'install_status' AND {_reads_one(_STATUS)}"
                f" AND {_reads_one(_TYPE)}")
    else:
        what = "event_name = 'update_page_params' AND coalesce(misc_map['_page_'] = 'detail', false)"
    window = f"AND stat_date BETWEEN {lo} AND {AS_OF}" if lo is not None else ""
    day = ", e.stat_date, d.packageid" if keep_day else ""
    return f"""
    SELECT e.umid AS "user", CAST(d.packageid AS VARCHAR) AS item, e.event_tm AS ts,
           CASE WHEN d.fcategoryid = 1 AND e.app_name = 'com.example.market' THEN 'app'
                WHEN d.fcategoryid = 2 AND e.app_name IN ('com.example.market', 'com.example.gamehub')
                THEN 'game' END AS segment{day}
    FROM (SELECT umid, app_name, event_tm, stat_date, {_integral_key("misc_map['appid']")} AS fid
          FROM event_log
          WHERE {what} {window} AND {_valid_device("imei")}
            AND umid IS NOT NULL AND event_tm IS NOT NULL) e
    JOIN (SELECT a.fid, a.fcategoryid, p.packageid
          FROM application a JOIN package_map p ON p.appid = a.fid
          WHERE a.stat_date = {AS_OF} AND p.stat_date = {AS_OF} AND p.fstatus = 1
            AND p.packageid IS NOT NULL) d ON e.fid = d.fid
    WHERE segment IS NOT NULL"""


def _sequences(events: str) -> str:
    return f"""SELECT segment, "user", list(item ORDER BY ts, item) AS items
    FROM ({events}) GROUP BY segment, "user\""""


def _vocab(events: str, min_count: int = 5) -> str:
    return f"""SELECT segment, item, count(*) AS count FROM ({events})
    GROUP BY segment, item HAVING count(*) >= {min_count}"""


def _in_vocab_events(events: str) -> str:
    return f"""SELECT e.* FROM ({events}) e
    JOIN ({_vocab(events)}) v ON e.segment = v.segment AND e.item = v.item"""


# ---------------------------------------------------------------- scans and selections
CATALOG_SNAPSHOT_SQL = f"SELECT * FROM app_catalog WHERE stat_date = {AS_OF}"
ACTION_HISTORY_SQL = "SELECT * FROM action_log WHERE stat_date <= 20240610"
EVENT_LOOKBACK_SQL = f"SELECT * FROM event_log WHERE stat_date BETWEEN 20240607 AND {AS_OF}"
ACTIVE_PACKAGE_MAP_SQL = (f"SELECT * FROM package_map WHERE stat_date = {AS_OF} "
                          "AND fstatus = 1 AND packageid IS NOT NULL")
CATALOG_SEGMENTS_SQL = f"""
SELECT DISTINCT pak_id, app_category_id, {_CATEGORY_SEGMENT} AS segment,
       {_LEGACY_SEGMENT} AS legacy_segment
FROM app_catalog WHERE stat_date = {AS_OF} AND app_category_id IS NOT NULL"""
INSTALL_EVENTS_SQL = f"""
SELECT * FROM event_log WHERE event_name = 'install_status'
  AND {_reads_one("misc_map['status']")} AND {_reads_one("misc_map['type']")}"""
DETAIL_VIEW_EVENTS_SQL = """
SELECT * FROM event_log WHERE event_name = 'update_page_params'
  AND coalesce(misc_map['_page_'] = 'detail', false)"""
VALID_DEVICE_EVENTS_SQL = f"SELECT * FROM event_log WHERE {_valid_device('imei')}"
CATALOG_DESCRIPTIONS_SQL = f"""
SELECT t.pak_id, c.app_name, t.pos_text FROM tagged_text t
JOIN app_catalog c ON t.pak_id = c.pak_id
WHERE c.stat_date = {AS_OF} AND t.pos_text IS NOT NULL AND c.app_name IS NOT NULL"""

# ---------------------------------------------------------------- interactions and sequences
ACTION_INTERACTIONS_SQL = _action_events()
NAME_KEYED_ACTION_INTERACTIONS_SQL = _action_events(3, key="app_name", segment=_LEGACY_SEGMENT)
INSTALL_INTERACTIONS_SQL = _client_events("install")
DETAIL_VIEW_INTERACTIONS_SQL = _client_events("detail_view")
ACTION_USER_SEQUENCES_SQL = _sequences(_action_events())
INSTALL_USER_SEQUENCES_SQL = _sequences(_client_events("install"))
ITEM_VOCABULARY_SQL = f"""
SELECT segment, item, count,
       CAST(row_number() OVER (PARTITION BY segment ORDER BY count DESC, item) - 1 AS INTEGER) AS idx
FROM ({_vocab(_action_events())})"""
VOCABULARY_STATS_SQL = f"""
SELECT segment, count(*) FILTER (WHERE c >= 5) AS vocab_size,
       coalesce(sum(c) FILTER (WHERE c >= 5), 0) AS retained_tokens, sum(c) AS total_tokens
FROM (SELECT segment, item, count(*) AS c FROM ({_action_events()}) GROUP BY segment, item)
GROUP BY segment"""
INSTALL_ITEM_COVERAGE_SQL = f"""
SELECT segment, count(*) AS distinct_items, count(*) FILTER (WHERE c >= 5) AS vocab_size,
       coalesce(sum(c) FILTER (WHERE c >= 5), 0) AS retained_tokens, sum(c) AS total_tokens,
       (count(*) FILTER (WHERE c >= 5))::DOUBLE / count(*) AS coverage
FROM (SELECT segment, item, count(*) AS c FROM ({_client_events()}) GROUP BY segment, item)
GROUP BY segment"""
FREQUENT_ITEM_EVENTS_SQL = f"""
SELECT e."user", e.item, e.ts, e.segment FROM ({_action_events()}) e
JOIN (SELECT segment, item FROM ({_action_events()}) GROUP BY segment, item HAVING count(*) > 5) f
  ON e.segment = f.segment AND e.item = f.item"""
IN_VOCABULARY_SEQUENCES_SQL = _sequences(_in_vocab_events(_action_events()))
PACKED_SEQUENCES_SQL = f"""
SELECT segment, CAST(gpos // 1000 AS BIGINT) AS chunk, list(item ORDER BY gpos) AS items
FROM (SELECT segment, item,
             row_number() OVER (PARTITION BY segment ORDER BY "user", ts, item) - 1 AS gpos
      FROM ({_in_vocab_events(_action_events())}))
GROUP BY segment, gpos // 1000"""


def _context_pairs(forward: list[float], backward: list[float]) -> str:
    """``forward[o-1]``: weight of the context at offset +o; ``backward[o-1]``: at offset -o."""
    fw = " ".join(f"WHEN {o} THEN {w}" for o, w in enumerate(forward, 1))
    bw = " ".join(f"WHEN {o} THEN {w}" for o, w in enumerate(backward, 1))
    return f"""
WITH pos AS (
  SELECT segment, "user", item,
         row_number() OVER (PARTITION BY segment, "user" ORDER BY ts, item) AS i
  FROM ({_in_vocab_events(_action_events())})),
pairs AS (
  SELECT a.segment, a.item AS a, b.item AS b, b.i - a.i AS o
  FROM pos a JOIN pos b ON a.segment = b.segment AND a."user" = b."user"
   AND b.i BETWEEN a.i + 1 AND a.i + {len(forward)}),
both_ways AS (
  SELECT segment, a AS center, b AS context, CASE o {fw} END AS w FROM pairs
  UNION ALL
  SELECT segment, b AS center, a AS context, CASE o {bw} END AS w FROM pairs)
SELECT segment, center, context, CAST(sum(w) AS DOUBLE) AS weight, count(*) AS pair_count
FROM both_ways GROUP BY segment, center, context"""


# Sampling weight of each offset under the legacy trainer's random window (w = 5):
# offsets +1..+5 and -1..-5.
LOPSIDED_FORWARD_WEIGHTS = [0.6, 0.4, 0.4, 0.2, 0.2]
LOPSIDED_BACKWARD_WEIGHTS = [0.8, 0.8, 0.6, 0.4, 0.2]
# Symmetric window: (w - |o| + 1) / w.
SYMMETRIC_WEIGHTS = [1.0, 0.8, 0.6, 0.4, 0.2]

CONTEXT_PAIR_WEIGHTS_LOPSIDED_SQL = _context_pairs(LOPSIDED_FORWARD_WEIGHTS, LOPSIDED_BACKWARD_WEIGHTS)
CONTEXT_PAIR_WEIGHTS_SYMMETRIC_SQL = _context_pairs(SYMMETRIC_WEIGHTS, SYMMETRIC_WEIGHTS)

# ---------------------------------------------------------------- streams (final state)
STREAMING_ACTION_SEQUENCES_SQL = _sequences(_action_events(bounded=False))
STREAMING_INSTALL_SEQUENCES_SQL = _sequences(_client_events("install", lo=None))
STREAMING_DAILY_ITEM_COUNTS_SQL = """
SELECT stat_date, pak_id, oper_event, count(*) AS events FROM action_log
WHERE pak_id IS NOT NULL AND stat_date IS NOT NULL AND oper_event IS NOT NULL
GROUP BY stat_date, pak_id, oper_event"""
STREAMING_DAILY_INSTALL_COUNTS_SQL = f"""
SELECT stat_date, segment, packageid, count(*) AS installs, count(DISTINCT "user") AS users
FROM ({_client_events("install", lo=None, keep_day=True)}) GROUP BY stat_date, segment, packageid"""
_EVENT_DAY = """CASE WHEN regexp_matches(substr(oper_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN CAST(strftime(TRY_STRPTIME(substr(oper_time, 1, 10), '%Y-%m-%d'), '%Y%m%d') AS BIGINT) END"""
STREAMING_LATE_ROW_COUNTS_SQL = f"""
SELECT stat_date, count(*) AS rows, count(*) FILTER (WHERE d < stat_date) AS late,
       count(*) FILTER (WHERE d > stat_date) AS early, count(*) FILTER (WHERE d IS NULL) AS unreadable
FROM (SELECT stat_date, {_EVENT_DAY} AS d FROM action_log WHERE stat_date IS NOT NULL)
GROUP BY stat_date"""

# ---------------------------------------------------------------- ingestion
INGEST_ACTION_LOG_SQL = """
SELECT * FROM action_log
WHERE coalesce(trim(imei), '') <> '' AND coalesce(trim(pak_id), '') <> ''
  AND coalesce(trim(oper_time), '') <> '' AND stat_date IS NOT NULL"""
INGEST_EVENT_LOG_SQL = """
SELECT * FROM event_log
WHERE coalesce(trim(umid), '') <> '' AND coalesce(trim(event_name), '') <> ''
  AND coalesce(trim(event_tm), '') <> '' AND misc_map IS NOT NULL AND stat_date IS NOT NULL"""

# ---------------------------------------------------------------- descriptions and word graphs
_TOKENS = """list_filter(list_transform(string_split(pos_text, ' '),
                 lambda p: string_split(regexp_replace(p, '_+$', ''), '_')), lambda a: len(a) = 2)"""
PARSED_TAGGED_TEXT_SQL = f"""
SELECT pak_id, list_transform(t, lambda x: x[1]) AS words, list_transform(t, lambda x: x[2]) AS tags
FROM (SELECT pak_id, {_TOKENS} AS t FROM tagged_text WHERE pos_text IS NOT NULL)"""
_NOUNS = f"list_transform(list_filter({_TOKENS}, lambda x: x[2] IN ('NN', 'NNS')), lambda x: x[1])"
DESCRIPTION_NOUNS_SQL = f"SELECT pak_id, {_NOUNS} AS nouns FROM tagged_text WHERE pos_text IS NOT NULL"
_IDF = f"""
SELECT word, df, ln(n::DOUBLE / (1 + df)) AS idf
FROM (SELECT w AS word, count(*) AS df
      FROM (SELECT unnest(list_distinct({_NOUNS})) AS w FROM tagged_text WHERE pos_text IS NOT NULL)
      GROUP BY w),
     (SELECT count(*) AS n FROM tagged_text WHERE pos_text IS NOT NULL)"""
NOUN_IDF_SQL = _IDF


def _graph(titled: bool) -> str:
    """CTEs ``docs(d, pak_id, nouns, title)`` and ``edges(d, pak_id, src, dst)``, one doc per row."""
    if titled:
        docs = f"""SELECT row_number() OVER () AS d, t.pak_id, {_NOUNS.replace('pos_text', 't.pos_text')} AS nouns,
                 list_filter(string_split(c.app_name, ' '), lambda x: x <> '') AS title
          FROM tagged_text t JOIN app_catalog c ON t.pak_id = c.pak_id
          WHERE c.stat_date = {AS_OF} AND t.pos_text IS NOT NULL AND c.app_name IS NOT NULL"""
        clique = """
  UNION
  SELECT a.d, a.pak_id, a.w, b.w FROM
    (SELECT d, pak_id, unnest(title) AS w FROM docs) a
    JOIN (SELECT d, unnest(title) AS w FROM docs) b ON a.d = b.d AND a.w <> b.w"""
    else:
        docs = f"""SELECT row_number() OVER () AS d, pak_id, {_NOUNS} AS nouns, []::VARCHAR[] AS title
          FROM tagged_text WHERE pos_text IS NOT NULL"""
        clique = ""
    return f"""
WITH docs AS ({docs}),
pos AS (SELECT d, pak_id, unnest(nouns) AS w, generate_subscripts(nouns, 1) AS i FROM docs),
near AS (SELECT a.d, a.pak_id, a.w AS a, b.w AS b
         FROM (SELECT p.*, o FROM pos p, range(1, 5) r(o)) a
         JOIN pos b ON a.d = b.d AND b.i = a.i + a.o WHERE a.w <> b.w),
edges AS (
  SELECT d, pak_id, a AS src, b AS dst FROM near
  UNION
  SELECT d, pak_id, b AS src, a AS dst FROM near{clique})"""


_USABLE_WORD_VECTORS = """
SELECT word, min(vector) AS vector FROM (
  SELECT DISTINCT word, vector FROM word_vectors
  WHERE vector IS NOT NULL AND list_count(vector) = len(vector))
GROUP BY word HAVING count(*) = 1"""


def _dot(a: str, b: str) -> str:
    return (f"(CASE WHEN len({a}) = len({b}) "
            f"THEN list_dot_product({a}::DOUBLE[], {b}::DOUBLE[]) END)")


_UNIFORM = "1.0 / count(*) OVER (PARTITION BY e.d, e.src)"
_POSITION = ("(CASE WHEN list_contains(docs.title, e.dst) THEN 10.0 ELSE 1.0 END) / "
             "sum(CASE WHEN list_contains(docs.title, e.dst) THEN 10.0 ELSE 1.0 END) "
             "OVER (PARTITION BY e.d, e.src)")
_IDF_SHARE = ("CASE WHEN sum(coalesce(i.idf, 1.0)) OVER (PARTITION BY e.d, e.src) = 0 THEN 0.0 "
              "ELSE coalesce(i.idf, 1.0) / sum(coalesce(i.idf, 1.0)) OVER (PARTITION BY e.d, e.src) END")
_SIMILARITY = (f"coalesce({_dot('vs.vector', 'vd.vector')}, 0.0) / "
               "count(*) OVER (PARTITION BY e.d, e.src)")


def _weights(titled: bool, expr: str) -> str:
    return f"""{_graph(titled)},
idf AS ({_IDF}),
wv AS ({_USABLE_WORD_VECTORS})
SELECT e.pak_id, e.src, e.dst, {expr} AS weight
FROM edges e JOIN docs ON docs.d = e.d
LEFT JOIN idf i ON i.word = e.dst
LEFT JOIN wv vs ON vs.word = e.src
LEFT JOIN wv vd ON vd.word = e.dst"""


NOUN_COOCCURRENCE_EDGES_SQL = _graph(False) + "\nSELECT pak_id, src, dst FROM edges"
TITLE_CLIQUE_EDGES_SQL = _graph(True) + "\nSELECT pak_id, src, dst FROM edges"
UNIFORM_EDGE_WEIGHTS_SQL = _weights(False, _UNIFORM)
POSITION_EDGE_WEIGHTS_SQL = _weights(True, _POSITION)
IDF_EDGE_WEIGHTS_SQL = _weights(False, _IDF_SHARE)
SIMILARITY_EDGE_WEIGHTS_SQL = _weights(False, _SIMILARITY)
MIXED_EDGE_WEIGHTS_SQL = _weights(True, f"0.25 * (({_UNIFORM}) + ({_POSITION}) + ({_IDF_SHARE}) + ({_SIMILARITY}))")

# ---------------------------------------------------------------- item vectors and neighbours
_VALID_VECTOR = "vector IS NOT NULL AND len(vector) = 32 AND list_count(vector) = 32"
_FINITE = "NOT list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x)))"
_USABLE_ITEM_VECTORS = f"""
SELECT pak_id, min(vector) AS vector, sqrt(list_dot_product(min(vector)::DOUBLE[], min(vector)::DOUBLE[])) AS norm
FROM (SELECT DISTINCT pak_id, vector FROM item_vectors WHERE {_VALID_VECTOR} AND {_FINITE})
GROUP BY pak_id HAVING count(*) = 1"""
_RANK_KEY = "sign(s) * floor(abs(s) * 1e6 + 0.5)"


def _ranked_pairs(queries: str, candidates: str, k: int = 10) -> str:
    """``(item, neighbor, score, rank)``: the top ``k`` non-zero candidates of each non-zero query."""
    return f"""
SELECT item, neighbor, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT item, neighbor, s AS score,
         row_number() OVER (PARTITION BY item ORDER BY {_RANK_KEY} DESC, neighbor) AS rank
  FROM (SELECT q.pak_id AS item, c.pak_id AS neighbor,
               list_dot_product(q.vector::DOUBLE[], c.vector::DOUBLE[]) / (q.norm * c.norm) AS s
        FROM ({queries}) q JOIN ({candidates}) c ON q.pak_id <> c.pak_id
        WHERE q.norm > 0 AND c.norm > 0))
WHERE rank <= {k}"""


TOP_K_SIMILAR_ITEMS_SQL = f"""
SELECT item, neighbor, rank, score FROM ({_ranked_pairs(_USABLE_ITEM_VECTORS, _USABLE_ITEM_VECTORS)})"""

_CATEGORIZED = f"""
SELECT v.pak_id, v.vector, v.norm, c.app_category_id FROM ({_USABLE_ITEM_VECTORS}) v
JOIN (SELECT DISTINCT pak_id, app_category_id FROM app_catalog
      WHERE stat_date = {AS_OF} AND app_category_id IS NOT NULL) c ON v.pak_id = c.pak_id"""
TOP_K_SIMILAR_WITHIN_CATEGORY_SQL = f"""
WITH cv AS ({_CATEGORIZED}),
s AS (
  SELECT q.app_category_id, q.pak_id AS item, c.pak_id AS neighbor,
         list_dot_product(q.vector::DOUBLE[], c.vector::DOUBLE[]) / (q.norm * c.norm) AS s
  FROM cv q JOIN cv c ON q.app_category_id = c.app_category_id AND q.pak_id <> c.pak_id
  WHERE q.norm > 0 AND c.norm > 0)
SELECT app_category_id, item, CAST(rank AS INTEGER) AS rank, neighbor, s AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY app_category_id, item
                               ORDER BY {_RANK_KEY} DESC, neighbor) AS rank FROM s)
WHERE rank <= 10"""
COSINE_PAIRS_WITHIN_CATEGORY_SQL = f"""
WITH cv AS ({_CATEGORIZED})
SELECT q.app_category_id, q.pak_id AS item, c.pak_id AS neighbor,
       list_dot_product(q.vector::DOUBLE[], c.vector::DOUBLE[]) / (q.norm * c.norm) AS score
FROM cv q JOIN cv c ON q.app_category_id = c.app_category_id AND q.pak_id <> c.pak_id
WHERE q.norm > 0 AND c.norm > 0"""

DAILY_LIST_STABILITY_SQL = """
with rows as (select distinct strptime(stat_date::varchar, '%Y%m%d')::date as day, stat_date, items from serving_lists),
near as (select distinct strptime(stat_date::varchar, '%Y%m%d')::date as day, items, n
         from (select stat_date, items, unnest(string_split(simitems, ',')) as n from serving_lists) where n <> ''),
seg as (select distinct pak_id, case when app_category_id between 1 and 33 then 'app' else 'game' end as segment
        from app_catalog where stat_date = 20240614 and app_category_id between 1 and 50),
kept as (select a.day, a.items, avg((b.n is not null)::int) as share
         from near a left join near b on b.day = a.day + 1 and b.items = a.items and b.n = a.n group by all)
select r.stat_date, segment, count(*) as items, count(*) filter (where l.items is null) as gone, avg(share) as stability
from kept k join rows r using (day, items) join seg on pak_id = k.items
left join rows l on l.day = k.day + 1 and l.items = k.items
where k.day + 1 in (select day from rows) group by all
"""

_FREQUENT_QUERIES = f"""
SELECT v.* FROM ({_USABLE_ITEM_VECTORS}) v
JOIN (SELECT item, count(*) AS freq FROM ({_action_events()}) GROUP BY item) f ON f.item = v.pak_id
WHERE v.norm > 0 ORDER BY f.freq DESC, v.pak_id LIMIT 100"""
TOP_K_FOR_FREQUENT_ITEMS_SQL = f"""
SELECT item, rank, neighbor, score FROM ({_ranked_pairs(_FREQUENT_QUERIES, _USABLE_ITEM_VECTORS)})"""

_RECENT_QUERIES = f"""
SELECT v.* FROM ({_USABLE_ITEM_VECTORS}) v
WHERE v.pak_id IN (SELECT item FROM ({_client_events("install", lo=AS_OF)}))"""
SIMILAR_FOR_RECENT_INSTALLS_SQL = f"""
SELECT item, rank, neighbor, score FROM ({_ranked_pairs(_RECENT_QUERIES, _USABLE_ITEM_VECTORS)})"""

VECTOR_LOOKUP_SQL = f"""
SELECT i.pak_id, v.vector FROM (SELECT DISTINCT pak_id FROM app_catalog
                                WHERE stat_date = {AS_OF} AND pak_id IS NOT NULL) i
LEFT JOIN ({_USABLE_ITEM_VECTORS}) v ON i.pak_id = v.pak_id"""
NORMALIZED_ITEM_VECTORS_SQL = f"""
SELECT pak_id, CASE WHEN norm > 0 THEN list_transform(vector, lambda x: x::DOUBLE / norm) END AS unit
FROM ({_USABLE_ITEM_VECTORS})"""
ITEM_VECTOR_SUMMARY_SQL = f"""
SELECT pak_id, list_sum(vector::DOUBLE[]) AS component_sum,
       list_dot_product(vector::DOUBLE[], vector::DOUBLE[]) AS squared_norm
FROM ({_USABLE_ITEM_VECTORS})"""
SAVE_AND_RELOAD_ITEM_VECTORS_SQL = f"SELECT DISTINCT pak_id, vector FROM item_vectors WHERE {_VALID_VECTOR}"

PUBLISH_SIMILAR_FROM_ITEM_VECTORS_SQL = f"""
WITH sv AS (
  SELECT v.pak_id, v.vector, v.norm, s.segment FROM ({_USABLE_ITEM_VECTORS}) v
  JOIN (SELECT DISTINCT pak_id, {_CATEGORY_SEGMENT} AS segment FROM app_catalog
        WHERE stat_date = {AS_OF}) s ON v.pak_id = s.pak_id
  WHERE s.segment IS NOT NULL),
s AS (
  SELECT q.segment, q.pak_id AS item, c.pak_id AS neighbor,
         list_dot_product(q.vector::DOUBLE[], c.vector::DOUBLE[]) / (q.norm * c.norm) AS s
  FROM sv q JOIN sv c ON q.segment = c.segment AND q.pak_id <> c.pak_id
  WHERE q.norm > 0 AND c.norm > 0),
r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY segment, item
                                             ORDER BY {_RANK_KEY} DESC, neighbor) AS rank FROM s)
  WHERE rank <= 10)
SELECT sv.pak_id AS items,
       coalesce((SELECT string_agg(neighbor, ',' ORDER BY rank) FROM r
                 WHERE r.segment = sv.segment AND r.item = sv.pak_id), '') AS simitems,
       CAST({AS_OF} AS BIGINT) AS stat_date
FROM sv"""

_CATALOG_CATEGORIES = f"""SELECT DISTINCT pak_id, app_category_id FROM app_catalog
    WHERE stat_date = {AS_OF} AND app_category_id IS NOT NULL"""
NEIGHBOUR_CATEGORY_AGREEMENT_SQL = f"""
WITH r AS ({_ranked_pairs(_USABLE_ITEM_VECTORS, _USABLE_ITEM_VECTORS)}),
c AS ({_CATALOG_CATEGORIES}),
m AS (
  SELECT c.app_category_id, r.item,
         CASE WHEN EXISTS (SELECT 1 FROM c c2 WHERE c2.pak_id = r.neighbor
                           AND c2.app_category_id = c.app_category_id) THEN 1 ELSE 0 END AS same
  FROM r JOIN c ON c.pak_id = r.item)
SELECT app_category_id, count(DISTINCT item) AS items, count(*) AS pairs,
       CAST(sum(same) AS BIGINT) AS same_category_pairs, sum(same)::DOUBLE / count(*) AS agreement
FROM m GROUP BY app_category_id"""

COLD_ITEM_COVERAGE_SQL = f"""
WITH seg AS (SELECT DISTINCT pak_id, {_CATEGORY_SEGMENT} AS segment FROM app_catalog
             WHERE stat_date = {AS_OF}),
cnt AS (SELECT segment, item, count(*) AS c FROM ({_action_events()}) GROUP BY segment, item)
SELECT s.segment, count(*) AS catalog_items, count(cnt.c) AS with_events,
       count(*) FILTER (WHERE cnt.c >= 5) AS in_vocabulary,
       count(*) - count(*) FILTER (WHERE cnt.c >= 5) AS cold_items
FROM seg s LEFT JOIN cnt ON cnt.segment = s.segment AND cnt.item = s.pak_id
WHERE s.segment IS NOT NULL GROUP BY s.segment"""

CO_ACTION_NEIGHBOURS_SQL = f"""
WITH used AS (SELECT DISTINCT segment, "user", item FROM ({_in_vocab_events(_action_events())})),
users AS (SELECT segment, item, count(*) AS n FROM used GROUP BY segment, item),
pairs AS (SELECT a.segment, a.item, b.item AS neighbor, count(*) AS shared_users
          FROM used a JOIN used b ON a.segment = b.segment AND a."user" = b."user" AND a.item <> b.item
          GROUP BY a.segment, a.item, b.item),
scored AS (SELECT p.*, p.shared_users / sqrt(CAST(x.n * y.n AS DOUBLE)) AS score FROM pairs p
           JOIN users x ON x.segment = p.segment AND x.item = p.item
           JOIN users y ON y.segment = p.segment AND y.item = p.neighbor)
SELECT segment, item, CAST(row_number() OVER (PARTITION BY segment, item ORDER BY round(score, 6) DESC, neighbor) AS INTEGER) AS rank,
       neighbor, shared_users, score
FROM scored QUALIFY rank <= 10"""
NEXT_INSTALL_HIT_RATE_SQL = f"""
WITH first AS (SELECT segment, "user", item, min(ts) AS ts, arg_min(stat_date, (ts, stat_date)) AS stat_date
               FROM ({_client_events("install", keep_day=True)}) GROUP BY segment, "user", item),
trials AS (SELECT segment, stat_date, item, lag(item) OVER (PARTITION BY segment, "user" ORDER BY ts, item) AS query
           FROM first QUALIFY query IS NOT NULL),
judged AS (SELECT t.*, (SELECT max(l.stat_date) FROM serving_lists l WHERE l.stat_date < t.stat_date) AS run FROM trials t),
served AS (SELECT stat_date, items, string_split(simitems, ',') AS near FROM serving_lists),
placed AS (SELECT j.segment, j.stat_date, EXISTS (SELECT 1 FROM served s WHERE s.stat_date = j.run AND s.items = j.query) AS covered,
                  (SELECT min(list_position(s.near, j.item)) FROM served s
                   WHERE s.stat_date = j.run AND s.items = j.query AND list_contains(s.near, j.item)) AS place FROM judged j)
SELECT stat_date, segment, count(*) AS trials, count(*) FILTER (WHERE covered) AS covered, count(place) AS hits,
       count(place) / count(*) AS hit_rate, coalesce(sum(1.0 / place), 0) / count(*) AS mrr
FROM placed GROUP BY stat_date, segment"""
RECOMMEND_FOR_DEVICES_SQL = f"""
WITH has AS (SELECT DISTINCT segment, "user", item FROM ({_action_events()})),
members AS (SELECT DISTINCT pak_id, {_CATEGORY_SEGMENT} AS segment FROM app_catalog WHERE stat_date = {AS_OF}),
served AS (SELECT items, near, min(place) AS place
           FROM (SELECT items, unnest(l) AS near, generate_subscripts(l, 1) AS place
                 FROM (SELECT items, list_filter(string_split(simitems, ','), lambda x: x <> '') AS l
                       FROM serving_lists WHERE stat_date = {AS_OF})) GROUP BY items, near),
votes AS (SELECT h.segment, h."user", s.near AS item, count(*) AS support, min(s.place) AS place
          FROM has h JOIN served s ON s.items = h.item JOIN members m ON m.pak_id = s.near AND m.segment = h.segment
          WHERE NOT EXISTS (SELECT 1 FROM has o WHERE o."user" = h."user" AND o.item = s.near)
          GROUP BY h.segment, h."user", s.near)
SELECT segment, "user", CAST(row_number() OVER (PARTITION BY segment, "user" ORDER BY support DESC, place, item) AS INTEGER) AS rank,
       item, support
FROM votes QUALIFY rank <= 10"""

# ---------------------------------------------------------------- registry
QUERIES: dict[str, str] = {
    "catalog_snapshot": CATALOG_SNAPSHOT_SQL,
    "action_history": ACTION_HISTORY_SQL,
    "event_lookback": EVENT_LOOKBACK_SQL,
    "active_package_map": ACTIVE_PACKAGE_MAP_SQL,
    "catalog_segments": CATALOG_SEGMENTS_SQL,
    "install_events": INSTALL_EVENTS_SQL,
    "detail_view_events": DETAIL_VIEW_EVENTS_SQL,
    "valid_device_events": VALID_DEVICE_EVENTS_SQL,
    "catalog_descriptions": CATALOG_DESCRIPTIONS_SQL,
    "action_interactions": ACTION_INTERACTIONS_SQL,
    "name_keyed_action_interactions": NAME_KEYED_ACTION_INTERACTIONS_SQL,
    "install_interactions": INSTALL_INTERACTIONS_SQL,
    "detail_view_interactions": DETAIL_VIEW_INTERACTIONS_SQL,
    "action_user_sequences": ACTION_USER_SEQUENCES_SQL,
    "install_user_sequences": INSTALL_USER_SEQUENCES_SQL,
    "item_vocabulary": ITEM_VOCABULARY_SQL,
    "vocabulary_stats": VOCABULARY_STATS_SQL,
    "install_item_coverage": INSTALL_ITEM_COVERAGE_SQL,
    "frequent_item_events": FREQUENT_ITEM_EVENTS_SQL,
    "in_vocabulary_sequences": IN_VOCABULARY_SEQUENCES_SQL,
    "packed_sequences": PACKED_SEQUENCES_SQL,
    "context_pair_weights_reference": CONTEXT_PAIR_WEIGHTS_LOPSIDED_SQL,
    "context_pair_weights_symmetric": CONTEXT_PAIR_WEIGHTS_SYMMETRIC_SQL,
    "streaming_action_sequences": STREAMING_ACTION_SEQUENCES_SQL,
    "streaming_install_sequences": STREAMING_INSTALL_SEQUENCES_SQL,
    "streaming_daily_item_counts": STREAMING_DAILY_ITEM_COUNTS_SQL,
    "streaming_daily_install_counts": STREAMING_DAILY_INSTALL_COUNTS_SQL,
    "streaming_late_row_counts": STREAMING_LATE_ROW_COUNTS_SQL,
    "ingest_action_log": INGEST_ACTION_LOG_SQL,
    "ingest_event_log": INGEST_EVENT_LOG_SQL,
    "parsed_tagged_text": PARSED_TAGGED_TEXT_SQL,
    "description_nouns": DESCRIPTION_NOUNS_SQL,
    "noun_idf": NOUN_IDF_SQL,
    "noun_cooccurrence_edges": NOUN_COOCCURRENCE_EDGES_SQL,
    "title_clique_edges": TITLE_CLIQUE_EDGES_SQL,
    "uniform_edge_weights": UNIFORM_EDGE_WEIGHTS_SQL,
    "position_edge_weights": POSITION_EDGE_WEIGHTS_SQL,
    "idf_edge_weights": IDF_EDGE_WEIGHTS_SQL,
    "similarity_edge_weights": SIMILARITY_EDGE_WEIGHTS_SQL,
    "mixed_edge_weights": MIXED_EDGE_WEIGHTS_SQL,
    "top_k_similar_items": TOP_K_SIMILAR_ITEMS_SQL,
    "top_k_similar_within_category": TOP_K_SIMILAR_WITHIN_CATEGORY_SQL,
    "cosine_pairs_within_category": COSINE_PAIRS_WITHIN_CATEGORY_SQL,
    "top_k_for_frequent_items": TOP_K_FOR_FREQUENT_ITEMS_SQL,
    "similar_for_recent_installs": SIMILAR_FOR_RECENT_INSTALLS_SQL,
    "vector_lookup": VECTOR_LOOKUP_SQL,
    "normalized_item_vectors": NORMALIZED_ITEM_VECTORS_SQL,
    "item_vector_summary": ITEM_VECTOR_SUMMARY_SQL,
    "save_and_reload_item_vectors": SAVE_AND_RELOAD_ITEM_VECTORS_SQL,
    "publish_similar_from_item_vectors": PUBLISH_SIMILAR_FROM_ITEM_VECTORS_SQL,
    "neighbour_category_agreement": NEIGHBOUR_CATEGORY_AGREEMENT_SQL,
    "cold_item_coverage": COLD_ITEM_COVERAGE_SQL,
    "daily_list_stability": DAILY_LIST_STABILITY_SQL,
    "co_action_neighbours": CO_ACTION_NEIGHBOURS_SQL,
    "next_install_hit_rate": NEXT_INSTALL_HIT_RATE_SQL,
    "recommend_for_devices": RECOMMEND_FOR_DEVICES_SQL,
}
