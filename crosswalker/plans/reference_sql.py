"""Reference SQL (DuckDB dialect) stating what the pipeline's queries return.

Each statement reads the raw input tables registered as views under their own names and restates
one product independently of the Spark plans: window ``row_number`` instead of aggregation-based
top-1, a full outer join where the Spark plan uses a grouped union, an OR join condition where the
Spark plan expands alternative keys. Tests run both and compare. The statements are assembled from
named common-table-expression fragments, so each product's SQL is one self-contained query.
"""

from __future__ import annotations

# Unicode whitespace and word-character classes (RE2 syntax), and ASCII punctuation.
_WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_NWS = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"
_WORD = r"[\p{L}\p{N}_]"
_PLACEHOLDERS = "('Unknown Analyst', 'Unkown Analyst', 'Unidentified Audience Member')"
_LINK_TYPES = "('LU', 'LC', 'LD', 'LF', 'LN', 'LO', 'LS', 'LX')"


def _t(col: str) -> str:
    """Right-trim spaces; blank is NULL."""
    return f"NULLIF(rtrim({col}), '')"


def _call_ctes(event_filter: str = "") -> str:
    return f"""
q AS (
  SELECT transcriptid, transcriptpersonid, min(proid) AS proid
  FROM components WHERE transcriptcomponenttypeid = 3 AND speakertypeid = 3
  GROUP BY transcriptid, transcriptpersonid),
ev AS (
  SELECT companyid, keydevid, transcriptid, mostimportantdateutc,
         CAST(year(mostimportantdateutc) AS INTEGER) AS year
  FROM (SELECT *, row_number() OVER (
          PARTITION BY companyid, keydevid
          ORDER BY transcriptcreationdate_utc DESC NULLS LAST,
                   transcriptcreationtime_utc DESC NULLS LAST, transcriptid DESC) AS rn
        FROM transcripts
        WHERE companyid IS NOT NULL AND rtrim(transcriptpresentationtypename) = 'Final'
        {event_filter})
  WHERE rn = 1),
cl AS (SELECT companyid, {_t('gvkey')} AS gvkey, startdate, enddate FROM company_links),
efl AS (
  SELECT DISTINCT ev.transcriptid, ev.companyid, ev.keydevid, ev.year, cl.gvkey
  FROM ev JOIN cl ON ev.companyid = cl.companyid
   AND (cl.startdate IS NULL OR year(cl.startdate) <= ev.year)
   AND (cl.enddate IS NULL OR ev.year IS NULL OR ev.year <= year(cl.enddate))
  WHERE cl.gvkey IS NOT NULL),
sel AS (
  SELECT transcriptid, transcriptpersonid, proid, companyid, gvkey, year
  FROM (SELECT q.transcriptid, q.transcriptpersonid, q.proid, efl.companyid, efl.gvkey, efl.year,
               row_number() OVER (PARTITION BY q.transcriptid, q.transcriptpersonid
                                  ORDER BY efl.companyid, efl.gvkey, efl.year) AS rn
        FROM q JOIN efl USING (transcriptid))
  WHERE rn = 1),
pe AS (SELECT transcriptpersonid, {_t('transcriptpersonname')} AS transcriptpersonname,
              {_t('companyname')} AS companyname FROM persons),
pr AS (SELECT proid, {_t('companyname')} AS companyname FROM professionals),
enr AS (
  SELECT DISTINCT sel.transcriptid, sel.transcriptpersonid, sel.proid, sel.companyid, sel.gvkey,
         sel.year, pe.transcriptpersonname, coalesce(pe.companyname, pr.companyname) AS companyofperson
  FROM sel LEFT JOIN pe USING (transcriptpersonid) LEFT JOIN pr ON sel.proid = pr.proid),
pan0 AS (
  SELECT transcriptpersonid, proid, companyid, gvkey, year, transcriptpersonname, companyofperson
  FROM (SELECT *, row_number() OVER (PARTITION BY gvkey, transcriptpersonid, companyofperson, year
                                     ORDER BY transcriptid) AS rn FROM enr)
  WHERE rn = 1),
pan AS (
  SELECT * FROM pan0
  WHERE transcriptpersonname IS NULL OR transcriptpersonname NOT IN {_PLACEHOLDERS})"""


def _feed(table: str, name_col: str, us_only: bool) -> str:
    us = "WHERE usfirm = 1" if us_only else ""
    return f"""
  SELECT DISTINCT {_t('ticker')} AS ticker, {_t('estimid')} AS estimid, amaskcd,
         {_t(name_col)} AS analyst, CAST(year(anndats) AS INTEGER) AS year
  FROM {table} {us}"""


def _forecast_ctes(us_only: bool = False) -> str:
    keys = " AND ".join(f"p.{k} IS NOT DISTINCT FROM r.{k}"
                        for k in ("ticker", "amaskcd", "estimid", "year"))
    pick = ", ".join(f"CASE WHEN p.present IS NOT NULL THEN p.{c} ELSE r.{c} END AS {c}"
                     for c in ("ticker", "estimid", "analyst", "amaskcd", "year"))
    return f"""
ptf AS ({_feed('price_targets', 'alysnam', us_only)}),
rcf AS ({_feed('recommendations', 'analyst', us_only)}),
rcn AS (
  SELECT DISTINCT * FROM (
    SELECT {pick} FROM (SELECT *, 1 AS present FROM ptf) p FULL JOIN rcf r ON {keys})
  WHERE analyst IS NOT NULL),
tl AS (SELECT {_t('ticker')} AS ticker, permno, sdate, edate FROM ticker_links),
sl AS (SELECT lpermno, {_t('gvkey')} AS gvkey, linkdt, linkenddt FROM security_links
       WHERE rtrim(linktype) IN {_LINK_TYPES}),
tyl AS (
  SELECT DISTINCT k.ticker, k.year, tl.permno
  FROM (SELECT DISTINCT ticker, year FROM rcn) k
  LEFT JOIN tl ON k.ticker = tl.ticker
   AND (tl.sdate IS NULL OR year(tl.sdate) <= k.year)
   AND (tl.edate IS NULL OR k.year IS NULL OR k.year <= year(tl.edate))),
pyl AS (
  SELECT DISTINCT k.permno, k.year, sl.gvkey
  FROM (SELECT DISTINCT permno, year FROM tyl WHERE permno IS NOT NULL) k
  LEFT JOIN sl ON sl.lpermno = k.permno AND sl.gvkey IS NOT NULL
   AND (sl.linkdt IS NULL OR year(sl.linkdt) <= k.year)
   AND (sl.linkenddt IS NULL OR k.year IS NULL OR k.year <= year(sl.linkenddt))),
fpan0 AS (
  SELECT DISTINCT r.ticker, r.estimid, r.analyst, r.amaskcd, r.year, t.permno, s.gvkey
  FROM rcn r
  JOIN tl t ON r.ticker = t.ticker
   AND (t.sdate IS NULL OR year(t.sdate) <= r.year)
   AND (t.edate IS NULL OR r.year IS NULL OR r.year <= year(t.edate))
  JOIN sl s ON s.lpermno = t.permno
   AND (s.linkdt IS NULL OR year(s.linkdt) <= r.year)
   AND (s.linkenddt IS NULL OR r.year IS NULL OR r.year <= year(s.linkenddt))
  WHERE r.ticker IS NOT NULL AND r.estimid IS NOT NULL AND r.analyst IS NOT NULL
    AND r.amaskcd IS NOT NULL AND r.year IS NOT NULL AND t.permno IS NOT NULL
    AND s.gvkey IS NOT NULL),
fpan AS (SELECT * FROM fpan0 WHERE analyst <> 'RESEARCH DEPARTMEN')"""


def _speaker_key_sql(src: str, name: str) -> str:
    """fname/lname of column ``name`` of relation ``src``."""
    noise = r"[()?\-]|III|II|IV|Jr\.|Sr\.|,[^\n]*|from[^\n]*|with[^\n]*|–[^\n]*| - [^\n]*"
    return f"""
  SELECT *,
    CASE WHEN ftok = '' THEN 'Error'
         ELSE NULLIF(upper(regexp_replace(ftok, '[^A-Za-z0-9_]', '', 'g')), '') END AS fname,
    CASE WHEN ltok = '' THEN 'Error'
         ELSE NULLIF(upper(regexp_replace(ltok, '[^A-Za-z0-9_]', '', 'g')), '') END AS lname
  FROM (
    SELECT *, regexp_extract(core, '^{_WS}*({_NWS}+)', 1) AS ftok,
      CASE WHEN regexp_extract(core, '(Van Den|Van|[dD][ei]n?){_WS}+{_WORD}*', 0) <> ''
           THEN regexp_extract(core, '(Van Den|Van|[dD][ei]n?){_WS}+{_WORD}*', 0)
           ELSE regexp_extract(
             CASE WHEN contains(core, '.') THEN list_last(string_split(core, '.'))
                  ELSE regexp_replace(core, '[!-/:-@\\[-`{{-~]', '', 'g') END,
             '({_NWS}+){_WS}*\\z', 1) END AS ltok
    FROM (
      SELECT *, list_last(string_split(
        regexp_replace(regexp_replace(
          CASE WHEN regexp_matches(s1, '\\.{_WS}*\\z') THEN replace(s1, '.', '') ELSE s1 END,
          '{noise}', '', 'g'), '(?s)( of |;).*', ''), ' for ')) AS core
      FROM (SELECT *, regexp_replace({name}, '\\p{{Nd}}+', '', 'g') AS s1 FROM {src})))"""


def _roster_key_sql(src: str, name: str) -> str:
    cut = rf"(,|III|II|IV|JR|SR|{_WS}{{3,}}{_WORD})[^\n]*"
    return f"""
  SELECT * EXCLUDE (parts, dropped),
    CASE WHEN len(parts) > 1 THEN NULLIF(upper(regexp_replace(parts[1], '{cut}', '', 'g')), '')
         ELSE NULLIF(upper(regexp_replace(regexp_replace(dropped, '{cut}', '', 'g'),
                                          '[^\\p{{L}}\\p{{N}}_]', '', 'g')), '') END AS lname1,
    CASE WHEN len(parts) > 1 THEN NULLIF(upper(regexp_replace(parts[2], '{cut}', '', 'g')), '')
         END AS lname2
  FROM (
    SELECT *, string_split({name}, '/') AS parts,
      CASE WHEN regexp_matches({name}, '{_NWS}{_WS}+{_NWS}')
           THEN regexp_replace(left({name}, length({name}) - 1), '^{_WS}+|{_WS}+\\z', '', 'g')
           ELSE {name} END AS dropped
    FROM {src})"""


def _match_ctes() -> str:
    return f"""
pank AS ({_speaker_key_sql('pan', 'transcriptpersonname')}),
fpank AS ({_roster_key_sql('fpan', 'analyst')}),
tmi AS (
  SELECT transcriptpersonid, proid, companyofperson, year, gvkey, fname, lname
  FROM (SELECT *, row_number() OVER (
          PARTITION BY transcriptpersonid, companyofperson, gvkey, year, lname
          ORDER BY proid NULLS LAST, fname NULLS FIRST) AS rn
        FROM pank WHERE lname IS NOT NULL AND gvkey IS NOT NULL AND year IS NOT NULL)
  WHERE rn = 1),
fmi AS (
  SELECT ticker, estimid, amaskcd, year, permno, gvkey, analyst, lname1, lname2
  FROM (SELECT *, row_number() OVER (
          PARTITION BY amaskcd, estimid, gvkey, year, lname1
          ORDER BY ticker, permno, analyst, lname2 NULLS FIRST) AS rn
        FROM fpank WHERE lname1 IS NOT NULL AND gvkey IS NOT NULL AND year IS NOT NULL)
  WHERE rn = 1),
pm AS (
  SELECT transcriptpersonid, proid, companyofperson, year, gvkey, fname, lname, ticker, estimid,
         amaskcd, permno, roster_lname1, roster_lname2, analyst
  FROM (SELECT l.*, r.ticker, r.estimid, r.amaskcd, r.permno, r.lname1 AS roster_lname1,
               r.lname2 AS roster_lname2, r.analyst,
               row_number() OVER (
                 PARTITION BY l.transcriptpersonid, r.amaskcd, l.companyofperson, r.estimid,
                              l.gvkey, l.year
                 ORDER BY r.ticker, r.permno, r.analyst, l.lname, r.lname1,
                          r.lname2 NULLS FIRST) AS rn
        FROM tmi l JOIN fmi r ON l.gvkey = r.gvkey AND l.year = r.year
         AND (l.lname = r.lname1 OR l.lname = r.lname2)
        WHERE l.lname <> 'Error')
  WHERE rn = 1),
bv AS (
  SELECT companyofperson, estimid, CAST(count(*) AS BIGINT) AS n_matches
  FROM pm WHERE companyofperson IS NOT NULL GROUP BY companyofperson, estimid),
bwin AS (
  SELECT companyofperson, estimid, n_matches,
         CAST(sum(n_matches) OVER (PARTITION BY estimid) AS BIGINT) AS total_estimid,
         n_matches / sum(n_matches) OVER (PARTITION BY estimid) AS pct_total
  FROM (SELECT *, row_number() OVER (PARTITION BY companyofperson
                                     ORDER BY n_matches DESC, estimid) AS rn FROM bv)
  WHERE rn = 1),
bxw AS (
  SELECT b.companyofperson, w.estimid, w.n_matches, w.total_estimid, w.pct_total
  FROM (SELECT DISTINCT companyofperson FROM pan0 WHERE companyofperson IS NOT NULL) b
  LEFT JOIN bwin w USING (companyofperson)),
av AS (
  SELECT transcriptpersonid, amaskcd, CAST(count(*) AS BIGINT) AS n_matches, min(proid) AS proid
  FROM pm WHERE transcriptpersonid IS NOT NULL GROUP BY transcriptpersonid, amaskcd),
axw AS (
  SELECT proid, transcriptpersonid, amaskcd, n_matches
  FROM (SELECT *, row_number() OVER (PARTITION BY transcriptpersonid
                                     ORDER BY n_matches DESC, amaskcd) AS rn FROM av)
  WHERE rn = 1)"""


def _with(*fragments: str, select: str) -> str:
    return "WITH " + ",".join(f.strip("\n") for f in fragments) + "\n" + select


_ALL = (_call_ctes(), _forecast_ctes(), _match_ctes())

ANALYST_QUESTIONS_SQL = _with(_call_ctes(), select="SELECT * FROM q")
LATEST_FINAL_TRANSCRIPTS_SQL = _with(_call_ctes(), select="SELECT * FROM ev")
EVENT_FIRM_LINKS_SQL = _with(_call_ctes(), select="SELECT * FROM efl")
SPEAKER_EVENT_LINKS_SQL = _with(_call_ctes(), select="SELECT * FROM sel")
SPEAKER_ENRICHMENT_SQL = _with(_call_ctes(), select="SELECT * FROM enr")
TRANSCRIPT_PANEL_SQL = _with(_call_ctes(), select="SELECT * FROM pan")
TRANSCRIPT_PANEL_CORE_EVENTS_SQL = _with(
    _call_ctes("AND keydeveventtypeid IN (48, 49, 50, 51, 52, 192)"), select="SELECT * FROM pan")
TRANSCRIPT_ANALYSTS_SQL = _with(_call_ctes(), select=f"""
SELECT DISTINCT transcriptpersonid, transcriptpersonname, companyofperson FROM pan0
WHERE transcriptpersonname IS NULL
   OR transcriptpersonname NOT IN ('Unknown Analyst', 'Unidentified Audience Member')""")
TRANSCRIPT_BROKERS_SQL = _with(_call_ctes(), select="""
SELECT DISTINCT companyofperson FROM pan0 WHERE companyofperson IS NOT NULL""")

FORECAST_FEED_YEARS_SQL = _with(_forecast_ctes(), select="""
SELECT 'price_targets' AS feed, ticker, estimid, amaskcd, analyst, year FROM ptf
UNION ALL
SELECT 'recommendations' AS feed, ticker, estimid, amaskcd, analyst, year FROM rcf""")
RECONCILED_FORECASTS_SQL = _with(_forecast_ctes(), select="SELECT * FROM rcn")
TICKER_YEAR_LINKS_SQL = _with(_forecast_ctes(), select="SELECT * FROM tyl")
PERMNO_YEAR_LINKS_SQL = _with(_forecast_ctes(), select="SELECT * FROM pyl")
FORECAST_PANEL_SQL = _with(_forecast_ctes(), select="SELECT * FROM fpan")
FORECAST_PANEL_US_SQL = _with(_forecast_ctes(us_only=True), select="SELECT * FROM fpan")
FORECAST_ANALYSTS_SQL = _with(_forecast_ctes(), select="""
SELECT amaskcd, analyst FROM (
  SELECT amaskcd, analyst, row_number() OVER (
    PARTITION BY amaskcd ORDER BY ticker, permno, gvkey, estimid, analyst) AS rn FROM fpan0)
WHERE rn = 1 AND analyst <> 'RESEARCH DEPARTMEN'""")
FORECAST_BROKERS_SQL = _with(_forecast_ctes(), select="SELECT DISTINCT estimid FROM fpan0")
FORECAST_NAME_CONFLICTS_SQL = _with(_forecast_ctes(), select="""
SELECT DISTINCT p.ticker, p.estimid, p.amaskcd, p.year, p.analyst AS pt_analyst,
       r.analyst AS rec_analyst
FROM ptf p JOIN rcf r
  ON p.ticker IS NOT DISTINCT FROM r.ticker AND p.amaskcd IS NOT DISTINCT FROM r.amaskcd
 AND p.estimid IS NOT DISTINCT FROM r.estimid AND p.year IS NOT DISTINCT FROM r.year
WHERE p.analyst IS NOT NULL AND r.analyst IS NOT NULL AND p.analyst <> r.analyst""")

SPEAKER_NAME_KEYS_SQL = "WITH n AS (SELECT DISTINCT " + _t("transcriptpersonname") + \
    " AS transcriptpersonname FROM persons WHERE " + _t("transcriptpersonname") + \
    " IS NOT NULL),\nk AS (" + _speaker_key_sql("n", "transcriptpersonname") + \
    ")\nSELECT transcriptpersonname, fname, lname FROM k"
ROSTER_NAME_KEYS_SQL = "WITH n AS (SELECT DISTINCT name FROM (SELECT " + _t("alysnam") + \
    " AS name FROM price_targets UNION ALL SELECT " + _t("analyst") + \
    " FROM recommendations) WHERE name IS NOT NULL),\nk AS (" + _roster_key_sql("n", "name") + \
    ")\nSELECT name, lname1, lname2 FROM k"

TRANSCRIPT_MATCH_INPUT_SQL = _with(*_ALL, select="SELECT * FROM tmi")
FORECAST_MATCH_INPUT_SQL = _with(*_ALL, select="SELECT * FROM fmi")
PANEL_MATCHES_SQL = _with(*_ALL, select="SELECT * FROM pm")
BROKER_VOTES_SQL = _with(*_ALL, select="SELECT * FROM bv")
BROKER_CROSSWALK_SQL = _with(*_ALL, select="SELECT * FROM bxw")
BROKER_CROSSWALK_MIN_SHARE_SQL = _with(*_ALL, select="SELECT * FROM bxw WHERE pct_total > 0.01")
ANALYST_CROSSWALK_SQL = _with(*_ALL, select="SELECT * FROM axw")
BROKER_MATCH_RATE_SQL = _with(*_ALL, select="""
SELECT CAST(count(*) AS BIGINT) AS total_companyofperson,
       CAST(count(estimid) AS BIGINT) AS total_matched FROM bxw""")
BROKER_COVERAGE_BY_YEAR_SQL = _with(*_ALL, select="""
SELECT coalesce(f.year, c.year) AS year, f.forecast_nbrokers, c.call_nbrokers
FROM (SELECT year, CAST(count(DISTINCT estimid) AS BIGINT) AS forecast_nbrokers
      FROM fpan GROUP BY year) f
FULL JOIN (SELECT year, CAST(count(DISTINCT companyofperson) AS BIGINT) AS call_nbrokers
           FROM pan GROUP BY year) c ON f.year IS NOT DISTINCT FROM c.year
ORDER BY year NULLS FIRST""")
BROKER_YEAR_CLASS_COUNTS_SQL = _with(*_ALL, select="""
SELECT 'call' AS side, year, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT companyofperson, year FROM pan WHERE year IS NOT NULL) GROUP BY year
UNION ALL
SELECT 'forecast' AS side, year, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT estimid, year FROM fpan WHERE year IS NOT NULL) GROUP BY year""")
BROKER_VOTE_TIES_SQL = _with(*_ALL, select="""
SELECT companyofperson, top_votes, list_sort(list(estimid)) AS tied, min(estimid) AS chosen
FROM (SELECT *, max(n_matches) OVER (PARTITION BY companyofperson) AS top_votes FROM bv)
WHERE n_matches = top_votes GROUP BY companyofperson, top_votes HAVING count(*) >= 2""")
ANALYST_VOTE_TIES_SQL = _with(*_ALL, select="""
SELECT transcriptpersonid, top_votes, list_sort(list(amaskcd)) AS tied, min(amaskcd) AS chosen
FROM (SELECT *, max(n_matches) OVER (PARTITION BY transcriptpersonid) AS top_votes FROM av)
WHERE n_matches = top_votes GROUP BY transcriptpersonid, top_votes HAVING count(*) >= 2""")
ANALYST_CROSSWALK_CONFLICTS_SQL = _with(*_ALL, select="""
SELECT amaskcd, CAST(count(*) AS BIGINT) AS n_persons,
       list_sort(list(transcriptpersonid)) AS persons, CAST(sum(n_matches) AS BIGINT) AS total_votes
FROM axw GROUP BY amaskcd HAVING count(*) >= 2""")
UNMATCHED_TRANSCRIPT_ANALYSTS_SQL = _with(*_ALL, select="""
SELECT transcriptpersonid, companyofperson, gvkey, year, lname FROM tmi l
WHERE NOT EXISTS (SELECT 1 FROM fmi r WHERE r.gvkey = l.gvkey AND r.year = l.year
                  AND (r.lname1 = l.lname OR r.lname2 = l.lname))""")
UNMATCHED_FORECAST_ANALYSTS_SQL = _with(*_ALL, select="""
SELECT amaskcd, estimid, gvkey, year, lname1, lname2 FROM fmi r
WHERE NOT EXISTS (SELECT 1 FROM tmi l WHERE r.gvkey = l.gvkey AND r.year = l.year
                  AND (r.lname1 = l.lname OR r.lname2 = l.lname))""")
MATCH_RATE_BY_YEAR_SQL = _with(*_ALL, select="""
SELECT year, CAST(count(*) AS BIGINT) AS call_rows, CAST(sum(m) AS BIGINT) AS matched_rows,
       sum(m) / count(*) AS rate
FROM (SELECT l.year, CASE WHEN EXISTS (
        SELECT 1 FROM fmi r WHERE r.gvkey = l.gvkey AND r.year = l.year
          AND (r.lname1 = l.lname OR r.lname2 = l.lname)) THEN 1 ELSE 0 END AS m FROM tmi l)
GROUP BY year""")
MATCH_BLOCK_SIZES_SQL = _with(*_ALL, select="""
SELECT l.gvkey, l.year, l.left_rows, r.right_rows, l.left_rows * r.right_rows AS all_pairs,
       CAST(coalesce(m.matched_pairs, 0) AS BIGINT) AS matched_pairs
FROM (SELECT gvkey, year, CAST(count(*) AS BIGINT) AS left_rows FROM tmi GROUP BY ALL) l
JOIN (SELECT gvkey, year, CAST(count(*) AS BIGINT) AS right_rows FROM fmi GROUP BY ALL) r
  USING (gvkey, year)
LEFT JOIN (SELECT a.gvkey, a.year, count(*) AS matched_pairs FROM tmi a JOIN fmi b
           ON a.gvkey = b.gvkey AND a.year = b.year AND (a.lname = b.lname1 OR a.lname = b.lname2)
           GROUP BY ALL) m USING (gvkey, year)""")
NAME_PARSE_FAILURES_SQL = _with(*_ALL, select="""
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE lname = 'Error') AS BIGINT)
       AS n_error, CAST(count(*) FILTER (WHERE lname IS NULL) AS BIGINT) AS n_null FROM pank""")
ENCODING_AUDIT_SQL = _with(_call_ctes(), select="""
SELECT companyofperson, CAST(count(*) AS BIGINT) AS n_rows,
       contains(companyofperson, '’') AS has_right_quote,
       contains(companyofperson, 'Ã') OR contains(companyofperson, 'â€') AS has_mojibake
FROM pan WHERE regexp_matches(companyofperson, '[^\\x00-\\x7F]') GROUP BY companyofperson""")
TRANSCRIPT_VERSION_AUDIT_SQL = _with(_call_ctes(), select="""
SELECT t.companyid, t.keydevid, CAST(count(*) AS BIGINT) AS n_versions,
       CAST(count(*) FILTER (WHERE rtrim(transcriptpresentationtypename) = 'Final') AS BIGINT)
         AS n_final,
       coalesce(arg_max(rtrim(transcriptpresentationtypename) = 'Final',
                        (transcriptcreationdate_utc, coalesce(transcriptcreationtime_utc, -1),
                         t.transcriptid)), false) AS newest_is_final,
       any_value(ev.transcriptid) AS chosen_transcriptid
FROM transcripts t LEFT JOIN ev ON t.companyid = ev.companyid AND t.keydevid = ev.keydevid
WHERE t.companyid IS NOT NULL GROUP BY t.companyid, t.keydevid""")
LATE_TRANSCRIPT_VERSIONS_SQL = _with(_call_ctes(), select="""
SELECT t.transcriptid, t.companyid, t.keydevid,
       CAST(t.transcriptcreationdate_utc - t.mostimportantdateutc AS INTEGER) AS days_late,
       ev.transcriptid IS NOT NULL AS replaces_choice
FROM transcripts t LEFT JOIN ev ON t.transcriptid = ev.transcriptid
WHERE t.mostimportantdateutc IS NOT NULL
  AND t.transcriptcreationdate_utc - t.mostimportantdateutc > 180""")
INPUT_VALIDATION_SQL = """
SELECT * FROM (VALUES
  ('transcripts', 'companyid_null', (SELECT count(*) FROM transcripts WHERE companyid IS NULL)),
  ('transcripts', 'date_null', (SELECT count(*) FROM transcripts WHERE mostimportantdateutc IS NULL)),
  ('components', 'speakertype_null', (SELECT count(*) FROM components WHERE speakertypeid IS NULL)),
  ('persons', 'name_null', (SELECT count(*) FROM persons
                            WHERE NULLIF(rtrim(transcriptpersonname), '') IS NULL)),
  ('professionals', 'company_null', (SELECT count(*) FROM professionals
                                     WHERE NULLIF(rtrim(companyname), '') IS NULL)),
  ('company_links', 'end_before_start', (SELECT count(*) FROM company_links WHERE enddate < startdate)),
  ('ticker_links', 'end_before_start', (SELECT count(*) FROM ticker_links WHERE edate < sdate)),
  ('security_links', 'permno_null', (SELECT count(*) FROM security_links WHERE lpermno IS NULL)),
  ('security_links', 'end_before_start', (SELECT count(*) FROM security_links
                                          WHERE linkenddt < linkdt)),
  ('price_targets', 'estimid_null', (SELECT count(*) FROM price_targets
                                     WHERE NULLIF(rtrim(estimid), '') IS NULL)),
  ('price_targets', 'amaskcd_null', (SELECT count(*) FROM price_targets WHERE amaskcd IS NULL)),
  ('price_targets', 'name_null', (SELECT count(*) FROM price_targets
                                  WHERE NULLIF(rtrim(alysnam), '') IS NULL)),
  ('recommendations', 'estimid_null', (SELECT count(*) FROM recommendations
                                       WHERE NULLIF(rtrim(estimid), '') IS NULL)),
  ('recommendations', 'amaskcd_null', (SELECT count(*) FROM recommendations WHERE amaskcd IS NULL)),
  ('recommendations', 'name_null', (SELECT count(*) FROM recommendations
                                    WHERE NULLIF(rtrim(analyst), '') IS NULL))
) AS v(table_name, rule, n_rows)"""

CALL_PARTICIPATION_PANEL_SQL = _with(*_ALL, select="""
SELECT k.amaskcd, k.gvkey, k.year, CAST(coalesce(c.n, 0) AS BIGINT) AS n_calls,
       coalesce(c.n, 0) > 0 AS on_call
FROM (SELECT DISTINCT amaskcd, gvkey, year FROM fpan) k
LEFT JOIN (SELECT x.amaskcd, s.gvkey, s.year, count(DISTINCT s.transcriptid) AS n
           FROM sel s JOIN axw x USING (transcriptpersonid) GROUP BY ALL) c
  USING (amaskcd, gvkey, year)""")
ANALYST_QUESTION_COUNTS_SQL = _with(*_ALL, select="""
SELECT c.amaskcd, c.year, CAST(c.n_calls AS BIGINT) AS n_calls,
       CAST(coalesce(q.n_questions, 0) AS BIGINT) AS n_questions
FROM (SELECT x.amaskcd, s.year, count(DISTINCT s.transcriptid) AS n_calls
      FROM sel s JOIN axw x USING (transcriptpersonid) GROUP BY ALL) c
LEFT JOIN (SELECT x.amaskcd, s.year, count(DISTINCT k.transcriptcomponentid) AS n_questions
           FROM sel s JOIN axw x USING (transcriptpersonid)
           JOIN components k ON k.transcriptid = s.transcriptid
            AND k.transcriptpersonid = s.transcriptpersonid
            AND k.transcriptcomponenttypeid = 3 AND k.speakertypeid = 3
           GROUP BY ALL) q ON q.amaskcd = c.amaskcd AND q.year IS NOT DISTINCT FROM c.year
WHERE c.n_calls >= 1""")
BROKER_QUESTION_SHARE_SQL = _with(*_ALL, select="""
SELECT year, CAST(rank AS INTEGER) AS rank, estimid, n_speaker_calls, share FROM (
  SELECT year, estimid, n_speaker_calls,
         n_speaker_calls / sum(n_speaker_calls) OVER (PARTITION BY year) AS share,
         row_number() OVER (PARTITION BY year ORDER BY n_speaker_calls DESC, estimid) AS rank
  FROM (SELECT e.year, b.estimid,
               CAST(count(DISTINCT (e.transcriptid, e.transcriptpersonid)) AS BIGINT)
                 AS n_speaker_calls
        FROM enr e JOIN bxw b ON e.companyofperson = b.companyofperson
        WHERE b.estimid IS NOT NULL GROUP BY ALL))
WHERE rank <= 10""")
TARGETS_AFTER_CALLS_SQL = _with(*_ALL, select="""
SELECT c.transcriptid, c.amaskcd, c.call_date,
       CAST(count(DISTINCT t) FILTER (WHERE t.anndats IS NOT NULL) AS BIGINT) AS n_targets
FROM (SELECT DISTINCT s.transcriptid, x.amaskcd, s.gvkey, s.year, tr.mostimportantdateutc AS call_date
      FROM sel s JOIN axw x USING (transcriptpersonid)
      JOIN transcripts tr ON tr.transcriptid = s.transcriptid
      WHERE tr.mostimportantdateutc IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT amaskcd, gvkey, year, ticker FROM fpan) f
  ON f.amaskcd = c.amaskcd AND f.gvkey = c.gvkey AND f.year = c.year
LEFT JOIN (SELECT DISTINCT NULLIF(rtrim(ticker), '') AS ticker, NULLIF(rtrim(cname), '') AS cname,
                  NULLIF(rtrim(estimid), '') AS estimid, NULLIF(rtrim(alysnam), '') AS alysnam,
                  amaskcd, horizon, value, NULLIF(rtrim(estcur), '') AS estcur, anndats, anntims,
                  actdats, usfirm FROM price_targets) t
  ON t.amaskcd = c.amaskcd AND t.ticker = f.ticker
 AND t.anndats BETWEEN c.call_date AND c.call_date + INTERVAL 7 DAY
GROUP BY c.transcriptid, c.amaskcd, c.call_date""")
ANALYST_BROKER_MOVES_SQL = _with(*_ALL, select="""
SELECT amaskcd, year, prev_year, from_estimid, to_estimid FROM (
  SELECT amaskcd, year, estimid AS to_estimid,
         lag(year) OVER (PARTITION BY amaskcd ORDER BY year) AS prev_year,
         lag(estimid) OVER (PARTITION BY amaskcd ORDER BY year) AS from_estimid
  FROM (SELECT amaskcd, year, estimid, row_number() OVER (
          PARTITION BY amaskcd, year ORDER BY count(*) DESC, estimid) AS rn
        FROM fpan GROUP BY amaskcd, year, estimid)
  WHERE rn = 1)
WHERE prev_year IS NOT NULL AND from_estimid <> to_estimid""")
NEAR_SURNAME_MATCHES_SQL = _with(*_ALL, select="""
SELECT DISTINCT l.transcriptpersonid, l.companyofperson, r.amaskcd, r.estimid, l.gvkey, l.year,
       l.lname, r.lname1,
       CASE WHEN levenshtein(l.lname, r.lname1) = 1 THEN 'lname1' ELSE 'lname2' END AS matched_to
FROM tmi l JOIN fmi r ON l.gvkey = r.gvkey AND l.year = r.year
WHERE l.lname <> 'Error' AND l.lname <> r.lname1 AND (r.lname2 IS NULL OR l.lname <> r.lname2)
  AND (levenshtein(l.lname, r.lname1) = 1 OR levenshtein(l.lname, r.lname2) = 1)""")
RELINK_FANOUT_AUDIT_SQL = _with(*_ALL, select="""
SELECT 'call' AS side, CAST(transcriptid AS VARCHAR) AS fact_id, year,
       CAST(count(DISTINCT gvkey) AS BIGINT) AS n_gvkey, list_sort(list(DISTINCT gvkey)) AS gvkeys
FROM efl GROUP BY transcriptid, year HAVING count(DISTINCT gvkey) >= 2
UNION ALL
SELECT 'forecast', t.ticker, t.year, CAST(count(DISTINCT p.gvkey) AS BIGINT),
       list_sort(list(DISTINCT p.gvkey))
FROM tyl t JOIN pyl p ON t.permno = p.permno AND t.year = p.year
WHERE p.gvkey IS NOT NULL GROUP BY t.ticker, t.year HAVING count(DISTINCT p.gvkey) >= 2""")

SPEAKER_EMPLOYER_MOVES_SQL = _with(_call_ctes(), select="""
SELECT transcriptpersonid, year, prev_year, from_employer, to_employer FROM (
  SELECT transcriptpersonid, year, companyofperson AS to_employer,
         lag(year) OVER (PARTITION BY transcriptpersonid ORDER BY year) AS prev_year,
         lag(companyofperson) OVER (PARTITION BY transcriptpersonid ORDER BY year) AS from_employer
  FROM (SELECT transcriptpersonid, year, companyofperson, row_number() OVER (
          PARTITION BY transcriptpersonid, year ORDER BY count(*) DESC, companyofperson) AS rn
        FROM pan WHERE companyofperson IS NOT NULL AND year IS NOT NULL
        GROUP BY transcriptpersonid, year, companyofperson)
  WHERE rn = 1)
WHERE prev_year IS NOT NULL AND from_employer <> to_employer""")

ANALYST_TENURE_SQL = _with(*_ALL, select="""
SELECT amaskcd, estimid, f.forecast_first_year, f.forecast_last_year, c.call_first_year,
       c.call_last_year
FROM (SELECT amaskcd, estimid, min(year) AS forecast_first_year, max(year) AS forecast_last_year
      FROM fpan GROUP BY amaskcd, estimid) f
FULL JOIN (SELECT x.amaskcd, b.estimid, min(p.year) AS call_first_year,
                  max(p.year) AS call_last_year
           FROM pan p JOIN axw x USING (transcriptpersonid)
           JOIN bxw b ON b.companyofperson = p.companyofperson AND b.estimid IS NOT NULL
           WHERE p.year IS NOT NULL
           GROUP BY x.amaskcd, b.estimid) c USING (amaskcd, estimid)""")

ATTRIBUTED_QUESTIONS_SQL = _with(*_ALL, """
asked AS (
  SELECT DISTINCT transcriptcomponentid, transcriptid, componentorder, transcriptpersonid,
         NULLIF(rtrim(componenttext, ' '), '') AS componenttext
  FROM components WHERE transcriptcomponenttypeid = 3 AND speakertypeid = 3),
main AS (
  SELECT amaskcd, year, estimid AS forecast_estimid
  FROM (SELECT amaskcd, year, estimid, row_number() OVER (
          PARTITION BY amaskcd, year ORDER BY count(*) DESC, estimid) AS rn
        FROM fpan GROUP BY amaskcd, year, estimid)
  WHERE rn = 1),
employers AS (
  SELECT transcriptid, transcriptpersonid, min(estimid) AS employer_estimid
  FROM enr JOIN bxw USING (companyofperson) GROUP BY transcriptid, transcriptpersonid)""", select="""
SELECT a.transcriptcomponentid, a.transcriptid, a.componentorder, a.transcriptpersonid, s.gvkey, s.year, x.amaskcd,
       m.forecast_estimid, e.employer_estimid, a.componenttext
FROM asked a JOIN sel s ON s.transcriptid = a.transcriptid AND s.transcriptpersonid = a.transcriptpersonid
LEFT JOIN axw x ON x.transcriptpersonid = a.transcriptpersonid
LEFT JOIN main m ON m.amaskcd = x.amaskcd AND m.year = s.year
LEFT JOIN employers e ON e.transcriptid = a.transcriptid AND e.transcriptpersonid = a.transcriptpersonid""")
CROSSWALK_ACCURACY_SQL = _with(*_ALL, """
verdicts AS (
  SELECT transcriptpersonid, amaskcd, sum(CASE WHEN is_match = 1 THEN 1 ELSE -1 END) AS balance
  FROM (SELECT DISTINCT * FROM reviewed_pairs) GROUP BY transcriptpersonid, amaskcd),
limits AS (SELECT DISTINCT n_matches AS min_votes FROM axw),
counts AS (
  SELECT min_votes, count(*) AS n_links, count(*) FILTER (WHERE balance > 0) AS n_correct,
         count(*) FILTER (WHERE balance < 0) AS n_wrong
  FROM limits JOIN axw ON axw.n_matches >= min_votes
  LEFT JOIN verdicts USING (transcriptpersonid, amaskcd) GROUP BY min_votes),
missed AS (
  SELECT *, (SELECT count(*) FROM verdicts WHERE balance > 0) - n_correct AS n_missed FROM counts)""", select="""
SELECT min_votes, n_links, n_correct, n_wrong, n_missed,
       n_correct / NULLIF(n_correct + n_wrong, 0) AS precision,
       n_correct / NULLIF(n_correct + n_missed, 0) AS recall
FROM missed""")

_OPINIONS = """
{name} AS (
  SELECT transcriptid, amaskcd, {columns}
  FROM (SELECT c.transcriptid, c.amaskcd, {columns}, row_number() OVER (
          PARTITION BY c.transcriptid, c.amaskcd ORDER BY anndats DESC, anntims DESC, {ties}) AS rn
        FROM asked c JOIN (SELECT DISTINCT gvkey, year, ticker FROM fpan) t USING (gvkey, year)
        JOIN (SELECT * REPLACE (rtrim(ticker, ' ') AS ticker) FROM {feed}) o
          ON o.ticker = t.ticker AND o.amaskcd = c.amaskcd AND o.anndats < c.call_date
        WHERE {valid})
  WHERE rn = 1)"""
QUESTIONER_OPINIONS_SQL = _with(*_ALL, """
firsts AS (
  SELECT transcriptid, transcriptpersonid, min(componentorder) AS first
  FROM components WHERE transcriptcomponenttypeid = 3 AND speakertypeid = 3
  GROUP BY transcriptid, transcriptpersonid),
asked AS (
  SELECT s.transcriptid, x.amaskcd, s.gvkey, s.year, t.mostimportantdateutc AS call_date,
         min(f.first) AS first
  FROM sel s JOIN axw x USING (transcriptpersonid) JOIN transcripts t USING (transcriptid)
  JOIN firsts f ON f.transcriptid = s.transcriptid AND f.transcriptpersonid = s.transcriptpersonid
  WHERE t.mostimportantdateutc IS NOT NULL GROUP BY ALL)""",
    _OPINIONS.format(name="rec", columns="ireccd, anndats", ties="ireccd", feed="recommendations", valid="true"),
    _OPINIONS.format(name="tgt", columns="value, estcur, anndats", ties="value, estcur", feed="price_targets",
                     valid="value IS NOT NULL"), select="""
SELECT a.transcriptid, a.amaskcd, a.call_date,
       CAST(1 + (SELECT count(*) FROM firsts f WHERE f.transcriptid = a.transcriptid AND f.first < a.first)
            AS INTEGER) AS queue_position,
       rec.ireccd, rec.anndats AS rec_date, tgt.value AS target, rtrim(tgt.estcur, ' ') AS target_currency,
       tgt.anndats AS target_date
FROM asked a LEFT JOIN rec USING (transcriptid, amaskcd) LEFT JOIN tgt USING (transcriptid, amaskcd)""")


def _latin1(col: str) -> str:
    """Each byte of ``col`` as the character with that code point (ISO-8859-1 decoding)."""
    return (f"array_to_string(list_transform(range(0, octet_length({col})), lambda i: "
            f"chr(('0x' || substr(hex({col}), 2 * i + 1, 2))::INTEGER)), '')")


def _decoded(col: str) -> str:
    return f"NULLIF(rtrim(CASE WHEN utf8 THEN decode({col}) ELSE {_latin1(col)} END), '')"


# A file is UTF-8 when every non-NULL value of both text columns decodes as UTF-8; otherwise all
# of its values are read as Latin-1.
SPEAKER_EXTRACT_INGEST_SQL = f"""
WITH raw AS (
  SELECT DISTINCT file_name, row_no, transcriptpersonid, transcriptpersonname, companyname
  FROM speaker_extract),
enc AS (
  SELECT file_name,
         bool_and((transcriptpersonname IS NULL OR try(decode(transcriptpersonname)) IS NOT NULL)
                  AND (companyname IS NULL OR try(decode(companyname)) IS NOT NULL)) AS utf8
  FROM raw GROUP BY file_name)
SELECT file_name, row_no, CAST(transcriptpersonid AS BIGINT) AS transcriptpersonid,
       {_decoded('transcriptpersonname')} AS transcriptpersonname,
       {_decoded('companyname')} AS companyname,
       CASE WHEN utf8 THEN 'utf-8' ELSE 'latin-1' END AS encoding
FROM raw JOIN enc USING (file_name)
"""

QUERIES: dict[str, str] = {
    "analyst_questions": ANALYST_QUESTIONS_SQL,
    "latest_final_transcripts": LATEST_FINAL_TRANSCRIPTS_SQL,
    "event_firm_links": EVENT_FIRM_LINKS_SQL,
    "speaker_event_links": SPEAKER_EVENT_LINKS_SQL,
    "speaker_enrichment": SPEAKER_ENRICHMENT_SQL,
    "transcript_panel": TRANSCRIPT_PANEL_SQL,
    "transcript_panel_core_events": TRANSCRIPT_PANEL_CORE_EVENTS_SQL,
    "transcript_analysts": TRANSCRIPT_ANALYSTS_SQL,
    "transcript_brokers": TRANSCRIPT_BROKERS_SQL,
    "forecast_feed_years": FORECAST_FEED_YEARS_SQL,
    "reconciled_forecasts": RECONCILED_FORECASTS_SQL,
    "ticker_year_links": TICKER_YEAR_LINKS_SQL,
    "permno_year_links": PERMNO_YEAR_LINKS_SQL,
    "forecast_panel": FORECAST_PANEL_SQL,
    "forecast_panel_us": FORECAST_PANEL_US_SQL,
    "forecast_analysts": FORECAST_ANALYSTS_SQL,
    "forecast_brokers": FORECAST_BROKERS_SQL,
    "forecast_name_conflicts": FORECAST_NAME_CONFLICTS_SQL,
    "speaker_name_keys": SPEAKER_NAME_KEYS_SQL,
    "roster_name_keys": ROSTER_NAME_KEYS_SQL,
    "transcript_match_input": TRANSCRIPT_MATCH_INPUT_SQL,
    "forecast_match_input": FORECAST_MATCH_INPUT_SQL,
    "panel_matches": PANEL_MATCHES_SQL,
    "broker_votes": BROKER_VOTES_SQL,
    "broker_crosswalk": BROKER_CROSSWALK_SQL,
    "broker_crosswalk_min_share": BROKER_CROSSWALK_MIN_SHARE_SQL,
    "analyst_crosswalk": ANALYST_CROSSWALK_SQL,
    "broker_match_rate": BROKER_MATCH_RATE_SQL,
    "broker_coverage_by_year": BROKER_COVERAGE_BY_YEAR_SQL,
    "broker_year_class_counts": BROKER_YEAR_CLASS_COUNTS_SQL,
    "broker_vote_ties": BROKER_VOTE_TIES_SQL,
    "analyst_vote_ties": ANALYST_VOTE_TIES_SQL,
    "analyst_crosswalk_conflicts": ANALYST_CROSSWALK_CONFLICTS_SQL,
    "unmatched_transcript_analysts": UNMATCHED_TRANSCRIPT_ANALYSTS_SQL,
    "unmatched_forecast_analysts": UNMATCHED_FORECAST_ANALYSTS_SQL,
    "match_rate_by_year": MATCH_RATE_BY_YEAR_SQL,
    "match_block_sizes": MATCH_BLOCK_SIZES_SQL,
    "name_parse_failures": NAME_PARSE_FAILURES_SQL,
    "encoding_audit": ENCODING_AUDIT_SQL,
    "transcript_version_audit": TRANSCRIPT_VERSION_AUDIT_SQL,
    "late_transcript_versions": LATE_TRANSCRIPT_VERSIONS_SQL,
    "input_validation": INPUT_VALIDATION_SQL,
    "call_participation_panel": CALL_PARTICIPATION_PANEL_SQL,
    "analyst_question_counts": ANALYST_QUESTION_COUNTS_SQL,
    "broker_question_share": BROKER_QUESTION_SHARE_SQL,
    "targets_after_calls": TARGETS_AFTER_CALLS_SQL,
    "analyst_broker_moves": ANALYST_BROKER_MOVES_SQL,
    "near_surname_matches": NEAR_SURNAME_MATCHES_SQL,
    "relink_fanout_audit": RELINK_FANOUT_AUDIT_SQL,
    "speaker_extract_ingest": SPEAKER_EXTRACT_INGEST_SQL,
    "speaker_employer_moves": SPEAKER_EMPLOYER_MOVES_SQL,
    "analyst_tenure": ANALYST_TENURE_SQL,
    "attributed_questions": ATTRIBUTED_QUESTIONS_SQL,
    "crosswalk_accuracy": CROSSWALK_ACCURACY_SQL,
    "questioner_opinions": QUESTIONER_OPINIONS_SQL,
}
