SELECT project_id,
       CASE WHEN (practice_name IN ('RI', 'HCIS')) IS NOT TRUE THEN 'practice'
            WHEN ends_with(region_id_chain, 'RG0002,RG0001') IS NOT TRUE THEN 'region'
            WHEN stage_name IS DISTINCT FROM 'Order Booked' THEN 'stage'
            WHEN (solid_complexity_level IN ('Advanced', 'Integrated')) IS NOT TRUE THEN 'complexity'
            ELSE 'in_scope' END AS verdict
FROM projects
LEFT JOIN practices USING (practice_id)
LEFT JOIN org_regions USING (region_id)
LEFT JOIN opportunities USING (opportunity_id)
