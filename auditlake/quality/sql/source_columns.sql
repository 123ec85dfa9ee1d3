SELECT table_name AS source, column_name, ordinal_position::BIGINT AS column_position
FROM information_schema.columns
WHERE table_name IN ('auditable_entities', 'auditors', 'audits', 'findings', 'audit_risks', 'finding_risks')
