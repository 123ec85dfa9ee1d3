SELECT findings.*, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS changed_at
FROM findings ANTI JOIN finding_updates USING (finding_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM finding_updates WHERE finding_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY finding_id ORDER BY changed_at DESC, update_id DESC) = 1
