SELECT * EXCLUDE (tenant) FROM weighing_history WHERE tenant = 'norvelma-ketju'
