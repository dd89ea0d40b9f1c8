SELECT key, avg_tmpr_c FROM records WHERE avg_tmpr_c > 0
