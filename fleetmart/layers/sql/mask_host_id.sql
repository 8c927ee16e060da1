SELECT format('H{}***', host_id[2:3]) AS host_id_masked, datacenter, biz_line FROM host_meta
