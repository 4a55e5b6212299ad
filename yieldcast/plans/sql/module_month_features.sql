SELECT row_id, plant_id, obs_date, module_name, month(obs_date)::INT AS month_no,
       pmax, vmp, imp, voc, isc, eff
FROM panel_train LEFT JOIN pv_modules USING (module_name)
