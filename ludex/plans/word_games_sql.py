"""Reference SQL (DuckDB dialect) for the word-game jobs, used as an independent check.

Guesses are replayed by a recursive walk per game carrying the hit and miss letter lists.
DuckDB upper-cases 'ß' to a single capital letter, whereas full case mapping gives 'SS';
the letter expression spells that mapping out.
"""

from __future__ import annotations

_LETTER = (
    r"upper(replace(regexp_replace(coalesce(guess, ''), "
    r"'^[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 'ß', 'ss'))"
)

WALK_CTE = f"""
WITH RECURSIVE
gs AS (SELECT DISTINCT game_id, seq, guess FROM word_guesses),
g AS (
  SELECT gs.game_id, gs.seq, {_LETTER} AS letter, w.secret,
         row_number() OVER (PARTITION BY gs.game_id ORDER BY gs.seq) AS k
  FROM gs JOIN word_games w USING (game_id)
),
walk AS (
  SELECT game_id, 0::BIGINT AS k, []::VARCHAR[] AS hits, []::VARCHAR[] AS misses, false AS won, false AS lost,
         NULL::VARCHAR AS label, NULL::INTEGER AS seq, NULL::VARCHAR AS letter, min(secret) AS secret
  FROM g GROUP BY game_id
  UNION ALL
  SELECT game_id, k, hits, misses,
         list_bool_and(list_transform(string_split(secret, ''), lambda c: list_contains(hits, c))) AS won,
         len(misses) >= 6 AS lost, label, seq, letter, secret
  FROM (
    SELECT game_id, k, seq, letter, secret, label,
           CASE WHEN label = 'hit' THEN list_append(hits0, letter) ELSE hits0 END AS hits,
           CASE WHEN label = 'miss' THEN list_append(misses0, letter) ELSE misses0 END AS misses
    FROM (
      SELECT w.game_id, g.k, g.seq, g.letter, w.secret, w.hits AS hits0, w.misses AS misses0,
             CASE WHEN w.won OR w.lost THEN 'ignored'
                  WHEN NOT regexp_matches(g.letter, '^\\p{{L}}$') THEN 'invalid'
                  WHEN list_contains(w.hits, g.letter) OR list_contains(w.misses, g.letter) THEN 'repeat'
                  WHEN contains(w.secret, g.letter) THEN 'hit'
                  ELSE 'miss' END AS label
      FROM walk w JOIN g ON g.game_id = w.game_id AND g.k = w.k + 1
    ) a
  ) b
),
steps AS (
  SELECT *, array_to_string(list_transform(string_split(secret, ''),
              lambda c: CASE WHEN lost OR list_contains(hits, c) THEN c ELSE '_' END), ' ') AS display,
         array_to_string(list_sort(misses), ', ') AS wrong_letters,
         CAST(6 - len(misses) AS INTEGER) AS attempts_left
  FROM walk WHERE k > 0
),
final AS (
  SELECT w.game_id, w.player_id, w.secret,
         CASE WHEN s.won THEN 'won' WHEN s.lost THEN 'lost' ELSE 'in_progress' END AS status,
         coalesce(s.display, array_to_string(list_transform(string_split(w.secret, ''), lambda c: '_'), ' ')) AS display,
         coalesce(s.wrong_letters, '') AS wrong_letters,
         coalesce(s.attempts_left, 6) AS attempts_left,
         coalesce(s.k, 0) AS n_guesses
  FROM word_games w
  LEFT JOIN (SELECT * FROM steps WHERE (game_id, k) IN (SELECT game_id, max(k) FROM steps GROUP BY game_id)) s
    USING (game_id)
)
"""

CLASSIFY_GUESSES_SQL = WALK_CTE + "SELECT game_id, seq, letter, label FROM steps"

GUESS_PROGRESS_SQL = WALK_CTE + "SELECT game_id, seq, display, wrong_letters, attempts_left FROM steps"

WORD_GAME_RESULTS_SQL = WALK_CTE + """
SELECT game_id, status, display, wrong_letters, attempts_left, n_guesses FROM final
"""

LETTER_HIT_RATES_SQL = WALK_CTE + """
SELECT letter, count(*) AS guesses, count(*) FILTER (WHERE label = 'hit') AS hits,
       (count(*) FILTER (WHERE label = 'hit')) / count(*) AS hit_rate
FROM steps WHERE label IN ('hit', 'miss') GROUP BY letter
"""

SECRET_DIFFICULTY_SQL = WALK_CTE + """
SELECT secret, count(*) AS games,
       count(*) FILTER (WHERE status = 'won') AS won,
       count(*) FILTER (WHERE status = 'lost') AS lost,
       count(*) FILTER (WHERE status = 'in_progress') AS in_progress,
       CASE WHEN count(*) FILTER (WHERE status IN ('won', 'lost')) > 0
            THEN (count(*) FILTER (WHERE status = 'won')) / (count(*) FILTER (WHERE status IN ('won', 'lost'))) END AS win_rate,
       avg(attempts_left) FILTER (WHERE status = 'won') AS mean_attempts_left
FROM final GROUP BY secret
"""

PLAYER_WORD_RESULTS_SQL = WALK_CTE + """
SELECT player_id, count(*) AS games,
       count(*) FILTER (WHERE status = 'won') AS won,
       count(*) FILTER (WHERE status = 'lost') AS lost,
       count(*) FILTER (WHERE status = 'in_progress') AS in_progress,
       CAST(sum(n_guesses) AS BIGINT) AS guesses
FROM final GROUP BY player_id
"""

_WORDS = """
words AS (
  SELECT response_id,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_type(body, '$[0]') = 'VARCHAR'
              THEN upper(json_extract_string(body, '$[0]')) END AS found_word
  FROM api_responses WHERE kind = 'word'
)"""

_CLUES = """
clues AS (
  SELECT response_id, word, status, body,
         CASE WHEN status = 200 AND json_valid(body)
                   AND json_type(body, '$[0].meanings[0].definitions[0].definition') = 'VARCHAR'
              THEN json_extract_string(body, '$[0].meanings[0].definitions[0].definition') END AS def
  FROM api_responses WHERE kind = 'definition'
)"""

EXTRACT_WORDS_SQL = "WITH " + _WORDS + """
SELECT response_id, coalesce(found_word, 'PYTHON') AS word FROM words
"""

EXTRACT_CLUES_SQL = "WITH " + _CLUES + """
SELECT response_id, word,
       CASE WHEN def IS NOT NULL AND length(def) > 120 THEN substr(def, 1, 117) || '...'
            WHEN def IS NOT NULL AND length(def) > 0 THEN def
            ELSE 'No clue found for the ' || word END AS clue
FROM clues
"""

API_RESPONSE_HEALTH_SQL = "WITH " + _WORDS + "," + _CLUES + """
, usable AS (
  SELECT response_id, found_word IS NOT NULL AS ok FROM words
  UNION ALL
  SELECT response_id, coalesce(length(def) > 0, false) AS ok FROM clues
)
SELECT kind, coalesce(CAST(status AS VARCHAR), 'failed') AS status_text, count(*) AS n,
       count(*) FILTER (WHERE body IS NOT NULL AND json_valid(body)) AS parse_ok,
       count(*) FILTER (WHERE u.ok) AS usable
FROM api_responses r LEFT JOIN usable u USING (response_id)
GROUP BY kind, status_text
"""
