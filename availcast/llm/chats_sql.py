"""DuckDB reference query for chat transcripts, using pairwise comparison of conversations."""

CHAT_TRANSCRIPTS = """
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, md5(text)) - 1 AS place,
           '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendered
    FROM (SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role,
                 coalesce(text, '') AS text
          FROM conversations WHERE conv_id IS NOT NULL)),
histories AS (
    SELECT history, min(conv_id) AS conv_id, count(*) AS n_copies
    FROM (SELECT conv_id, list([role, text] ORDER BY place) AS history FROM turns GROUP BY ALL)
    GROUP BY history),
maximal AS (
    FROM histories own
    WHERE NOT EXISTS (FROM histories other
                      WHERE len(other.history) > len(own.history)
                        AND other.history[:len(own.history)] = own.history)),
placed AS (
    SELECT *, sum(length(rendered)) OVER (PARTITION BY conv_id, place // 1024 ORDER BY place)
              - length('<|im_end|>') - 1 AS text_end
    FROM turns JOIN maximal USING (conv_id))
SELECT conv_id, place // 1024 AS part, count(*) AS n_turns, n_copies,
       string_agg(rendered, '' ORDER BY place) AS text,
       coalesce(string_agg((text_end - length(placed.text)) || ':' || text_end, ',' ORDER BY place)
                FILTER (role = 'assistant'), '') AS answer_spans
FROM placed GROUP BY conv_id, part, n_copies"""
