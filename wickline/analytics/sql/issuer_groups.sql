WITH RECURSIVE contacts AS (
    SELECT symbol, kind,
           translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM (SELECT symbol, unnest(['phone', 'site']) AS kind, unnest([phone, web_url]) AS text FROM stage_profiles)
    WHERE contact <> ''
), reached AS (
    SELECT symbol, kind, contact FROM contacts
    UNION
    SELECT reached.symbol, onward.kind, onward.contact
    FROM reached JOIN contacts holder USING (kind, contact) JOIN contacts onward ON onward.symbol = holder.symbol
)
SELECT profile.symbol, coalesce(min(holder.symbol), profile.symbol) AS group_symbol,
       greatest(count(DISTINCT holder.symbol), 1) AS group_size
FROM stage_profiles profile
LEFT JOIN reached ON reached.symbol = profile.symbol
LEFT JOIN contacts holder USING (kind, contact)
GROUP BY profile.symbol
