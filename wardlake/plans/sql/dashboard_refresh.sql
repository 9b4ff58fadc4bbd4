-- uses: executive_kpis
SELECT * FROM executive_kpis
