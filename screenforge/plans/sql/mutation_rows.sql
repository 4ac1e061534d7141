-- uses: contributors
SELECT * FROM mutations JOIN contributors USING (dataset) WHERE entrez_id IS NOT NULL
