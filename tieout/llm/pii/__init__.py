"""PII detection using pattern matching and a skip-chain conditional random field (CRF)."""
