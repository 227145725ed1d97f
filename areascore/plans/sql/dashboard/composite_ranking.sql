-- uses: ranked_facts
SELECT suburb_id, suburb_name, composite, rank, under_budget, eligible FROM ranked_facts
