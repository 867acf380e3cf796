WITH entries AS (
    SELECT line_id, inscrits::HUGEINT AS inscrits, unnest(slots, recursive := true)
    FROM ${distinct_lines}
    WHERE inscrits > 0
), parsed AS (
    SELECT *, regexp_replace(pct, ${padding}, '', 'g') AS trimmed,
           CASE WHEN regexp_full_match(trimmed, '[0-9]{1,9}([,.][0-9]{1,9})?')
                THEN replace(trimmed, ',', '.') END AS number,
           (number::DECIMAL(28, 9) * 1000000000)::HUGEINT AS billionths
    FROM entries
    WHERE voix IS NOT NULL
)
SELECT line_id, slot,
       CASE WHEN pct IS NULL THEN 'missing'
            WHEN number IS NULL THEN 'unreadable'
            WHEN abs(billionths * inscrits - voix::HUGEINT * 100000000000) > inscrits * 10000000
            THEN 'mismatch' END AS problem,
       pct AS published_text, number::DOUBLE AS published_pct, 100 * voix / inscrits AS computed_pct
FROM parsed
WHERE problem IS NOT NULL
