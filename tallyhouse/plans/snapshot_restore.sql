-- Version 1 was the current one on 2024-12-31.
SELECT * FROM rollback_silver
