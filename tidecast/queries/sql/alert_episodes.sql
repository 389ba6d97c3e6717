-- uses: breach_stretches
SELECT * RENAME (ended_at AS resolved_at) FROM breach_stretches WHERE fired_at IS NOT NULL
