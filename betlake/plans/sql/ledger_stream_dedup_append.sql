-- One row per distinct ledger movement.
SELECT DISTINCT * FROM ledger
