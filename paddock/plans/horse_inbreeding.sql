WITH RECURSIVE stallion AS (
    SELECT DISTINCT ON (hanshoku_toroku_bango) * FROM jvd_hn ORDER BY hanshoku_toroku_bango, received_at DESC
), parents AS (
    SELECT hanshoku_toroku_bango AS id, hanshoku_toroku_bango_chichi AS parent FROM stallion
    UNION SELECT hanshoku_toroku_bango, hanshoku_toroku_bango_haha FROM stallion
), horse AS (
    SELECT DISTINCT ON (ketto_toroku_bango) ketto_toroku_bango AS horse, ketto_joho_01a AS sire, ketto_joho_02a AS dam, ketto_joho_05a AS dam_sire
    FROM jvd_um ORDER BY ketto_toroku_bango, received_at DESC
), up(horse, line) AS (
    SELECT horse, [sire] FROM horse WHERE trim(sire) <> ''
    UNION ALL
    SELECT horse, list_append(line, parent) FROM up JOIN parents ON id = line[-1]
    WHERE trim(parent) <> '' AND len(line) < 5 AND NOT list_contains(line, parent)
), down(horse, line) AS (
    SELECT horse, [dam] FROM horse WHERE trim(dam) <> ''
    UNION ALL
    SELECT down.horse, list_append(line, parent)
    FROM down JOIN (SELECT horse, NULL AS id, dam_sire AS parent FROM horse UNION ALL SELECT NULL, id, parent FROM parents) p
        ON (len(line) = 1 AND p.horse = down.horse) OR (len(line) > 1 AND p.id = line[-1])
    WHERE trim(parent) <> '' AND len(line) < 5 AND NOT list_contains(line, parent)
), pair AS (
    SELECT up.horse, up.line[-1] AS ancestor, 0.5 ** (len(up.line) + len(down.line) - 1) AS part
    FROM up JOIN down ON up.horse = down.horse AND up.line[-1] = down.line[-1]
    WHERE len(list_intersect(up.line, down.line)) = 1
)
SELECT horse.horse AS ketto_toroku_bango, coalesce(sum(part), 0)::DOUBLE AS inbreeding, count(DISTINCT ancestor) AS common_ancestors
FROM horse LEFT JOIN pair ON pair.horse = horse.horse GROUP BY ALL
