-- Stored contracts per status present.
SELECT contract_status, count(*)::BIGINT AS total FROM contracts GROUP BY contract_status
