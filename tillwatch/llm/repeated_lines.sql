WITH texts AS (SELECT doc_id, text, if(text != '', string_split(text, chr(10)), []) AS lines FROM documents),
lines AS (SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM texts),
filled AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines WHERE content != ''),
windows AS (
    SELECT doc_id, place, lead(place, 2) OVER onward AS last_place,
        [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY last_place IS NOT NULL),
repeated AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, place) > 1),
covered AS (SELECT doc_id, unnest(range(place, last_place + 1)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(line, chr(10) ORDER BY place) AS remaining
    FROM lines ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(lines) AS n_lines, len(lines) - coalesce(n, 0) AS n_removed,
    CASE WHEN text IS NOT NULL THEN coalesce(remaining, '') END AS kept_text
FROM texts LEFT JOIN kept USING (doc_id)
