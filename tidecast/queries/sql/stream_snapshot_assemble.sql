-- uses: snapshot_assemble
SELECT * FROM snapshot_assemble
